"""Nothing of the inputs is lost on the way: whole sheets, every series, all
files of a table, all bytes of a text."""

from __future__ import annotations

import email
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricewatch import jobs
from pricewatch.functions.mail import attachments
from pricewatch.functions.text import to_price
from pricewatch.operators.downloads import load_text_documents
from pricewatch.streaming import incremental as st
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("job, table, sql", [
    (jobs.stream_latest_snapshots, "snapshots", st.STREAM_LATEST_SNAPSHOTS_SQL),
    (jobs.stream_validated_items, "model_responses", st.STREAM_VALIDATED_ITEMS_SQL),
    (jobs.stream_latest_answers, "model_responses", st.STREAM_LATEST_ANSWERS_SQL),
])
def test_streams_read_tables_of_part_files(spark, job, table, sql):
    source, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="parts-")
    for name in os.listdir(source):
        if name.endswith(".parquet") and name != f"{table}.parquet":
            shutil.copy(os.path.join(source, name), root)
    rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
    os.makedirs(os.path.join(root, f"{table}.parquet"))
    half = rows.num_rows // 2
    for i, part in enumerate((rows.slice(0, half), rows.slice(half))):
        pq.write_table(part, os.path.join(root, f"{table}.parquet", f"part-{i}.parquet"))
    result = job(spark, root)
    assert result.count() > 0
    assert_same(result, sql, source)


def test_every_routed_series_is_reported(spark):
    root = data_dir("sf0.01")
    routed = jobs.build_work_list(spark, root).where("routed")
    for channel, job in (("web", jobs.web_source_extraction), ("mail", jobs.mail_source_extraction)):
        expected = {(r.spider, r.sic) for r in routed.where(F.col("channel") == channel).select("spider", "sic").collect()}
        assert {(r.spider, r.sic) for r in job(spark, root).select("spider", "sic").collect()} == expected


def test_invalid_bytes_become_replacement_characters(spark):
    files = spark.createDataFrame([(1, "s", "a.txt", bytearray(b"a\xffb"))], "file_id long, spider string, path string, content binary")
    assert load_text_documents(files).first().content == "a\ufffdb"


def test_prices_are_rounded_once(spark):
    prices = spark.createDataFrame([(12.345678499999999,), (12.3456785,)], "p double").select(to_price("p").alias("p")).collect()
    assert [str(r.p) for r in prices] == ["12.345678", "12.345679"]


def test_attached_messages_keep_their_content():
    # A message made up for the test, with another one attached.
    raw = ("Content-Type: multipart/mixed; boundary=x\n\n--x\nContent-Type: message/rfc822\n"
           "Content-Disposition: attachment; filename=a.eml\n\nSubject: inner\n\nhello\n--x--\n")
    (_, name, kind, content), = attachments(email.message_from_string(raw))
    assert (name, kind) == ("a.eml", "message/rfc822") and b"Subject: inner" in content and b"hello" in content


def test_quotes_come_from_pages_files_and_mails(spark):
    quotes = jobs.table_quotes(spark, data_dir("sf0.001"))
    assert {r[0] for r in quotes.select(F.substring_index("doc_key", ":", 1)).distinct().collect()} == {"page", "file", "mail"}


def test_exported_attachments_are_stored(spark, scratch_dir):
    store = f"{scratch_dir}/exported"
    kept = jobs.export_attachments(spark, data_dir("sf0.01"), store)
    books = kept.where(F.col("content_type").endswith("sheet")).count()
    assert 0 < spark.read.parquet(f"{store}/files").count() == kept.count() - books
    assert spark.read.parquet(f"{store}/sheet_cells").select("message_id", "att_pos").distinct().count() <= books
