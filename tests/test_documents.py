"""Mail, workbook, CSV, PDF and chunking jobs on documents the tests build.

Every message, workbook and report below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import random
import zipfile
from email.message import EmailMessage

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from pricewatch.operators import downloads as dl
from pricewatch.operators import mail as ml
from pricewatch.operators import tokens as tk

XLSX = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"


def workbook(sheets: dict) -> bytes:
    """A minimal .xlsx: ``{sheet name: {(row, col): value}}``; strings go to
    shared strings, numbers are written as given."""
    shared, index = [], {}
    parts = {}
    for n, (name, cells) in enumerate(sheets.items(), start=1):
        rows = {}
        for (r, c), v in sorted(cells.items()):
            ref = f"{chr(64 + c)}{r}"
            if isinstance(v, str):
                if v not in index:
                    index[v] = len(shared)
                    shared.append(v)
                xml = f'<c r="{ref}" t="s"><v>{index[v]}</v></c>'
            else:
                xml = f'<c r="{ref}"><v>{v}</v></c>'
            rows.setdefault(r, []).append(xml)
        body = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
        parts[f"xl/worksheets/sheet{n}.xml"] = (
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f"<sheetData>{body}</sheetData></worksheet>")
    ns = ('xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"')
    sheet_xml = "".join(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>' for i, name in enumerate(sheets, start=1))
    parts["xl/workbook.xml"] = f"<workbook {ns}><sheets>{sheet_xml}</sheets></workbook>"
    rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="x"/>'
                   for i in range(1, len(sheets) + 1))
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{sst}</sst>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, xml in parts.items():
            zf.writestr(name, xml)
    return buf.getvalue()


def message(subject, body="hello", html=None, attachments=(), sender="desk@example.test"):
    m = EmailMessage()
    m["From"] = f"Price Desk <{sender}>"
    m["Subject"] = subject
    m["Date"] = "Sat, 30 Nov 2024 16:54:02 +0000"
    if html is not None and body is None:
        m.set_content(html, subtype="html")
    else:
        m.set_content(body)
        if html is not None:
            m.add_alternative(html, subtype="html")
    for name, ctype, data in attachments:
        maintype, subtype = ctype.split("/")
        m.add_attachment(data, maintype=maintype, subtype=subtype, filename=name)
    return m.as_bytes()


@pytest.fixture(scope="module")
def mailbox(spark):
    wb = workbook({"Prices": {(1, 1): "Price report", (2, 1): "Item", (2, 2): "Price", (3, 1): "Soy Oil", (3, 2): 1.25}})
    raws = [
        (1, message("oils_mail weekly prices", attachments=[("oils.xlsx", XLSX, wb), ("chart.png", "image/png", b"x")])),
        (2, message("Weekly digest", body="nothing for OILS_MAIL here")),
        (3, message("Re: report", body=None, html="<p>dairy_mail prices</p>",
                    attachments=[("b.csv", "text/csv", b"Item,Low\n Butter ,1.5\n\nCheese,2\n"),
                                 ("a.csv", "text/csv", b"Item,Low,High\nMilk,1\n")])),
        (4, message("meatwire sign-in code", body="Your code is 144800. Ref 1234567 or x123456.")),
        (5, message("dairy_mail: old", body="older dairy_mail")),
        (6, b"not really a message"),
    ]
    df = spark.createDataFrame([(i, "INBOX", dt.datetime(2024, 11, 30), raw) for i, raw in raws],
                               "message_id bigint, mailbox string, received_at timestamp, raw binary")
    profiles = spark.createDataFrame(
        [("oils_mail", "mail", "source", "oils_mail", "head_tail"), ("dairy_mail", "mail", "source", "dairy_mail", "head_tail"),
         ("meat_board", "web", "provider_code", "meatwire", None), ("paper_index", "web", "source", None, None)],
        "spider string, channel string, batch_by string, mail_keyword string, sheet_trim string")
    return df, profiles


def test_scan_messages(mailbox):
    df, _ = mailbox
    got = {r.message_id: r for r in ml.scan_messages(df).collect()}
    assert got[1].sender == "desk@example.test" and got[1].content_type == "multipart/mixed"
    assert got[1].n_parts == 3 and got[1].n_attachments == 2
    assert got[2].n_parts == 0 and got[2].subject == "Weekly digest"
    assert got[1].sent_at == dt.datetime(2024, 11, 30, 16, 54, 2)
    assert got[6].sender is None and got[6].subject is None and got[6].content_type is None


def test_keywords_latest_body_and_code(mailbox):
    df, profiles = mailbox
    matches = ml.filter_messages(df, profiles)
    pairs = sorted((r.spider, r.message_id) for r in matches.collect())
    assert pairs == [("dairy_mail", 3), ("dairy_mail", 5), ("meat_board", 4), ("oils_mail", 1), ("oils_mail", 2)]
    latest = ml.latest_source_message(matches)
    assert {r.spider: r.message_id for r in latest.collect()} == {"dairy_mail": 5, "meat_board": 4, "oils_mail": 2}
    bodies = ml.message_body(df, latest)
    codes = {r.spider: r.code for r in ml.verification_code(bodies, profiles).collect()}
    assert codes == {"meat_board": "144800"}


def test_attachments_csv_and_workbooks(spark, mailbox):
    df, profiles = mailbox
    latest = spark.createDataFrame([("oils_mail", 1), ("dairy_mail", 3)], "spider string, message_id bigint")
    exported = ml.export_attachments(df, latest)
    kept = sorted((r.spider, r.att_pos, r.filename) for r in exported.collect())
    assert kept == [("dairy_mail", 0, "b.csv"), ("dairy_mail", 1, "a.csv"), ("oils_mail", 0, "oils.xlsx")]
    first = {r.spider: r.filename for r in ml.first_attachment(exported, profiles.withColumn(
        "channel", F.lit("mail"))).collect()}
    assert first["dairy_mail"] == "a.csv"
    records = {(r.att_pos, r.record_no): r.content for r in ml.load_csv_records(exported).collect()}
    assert records == {(0, 1): "Item: Butter\nLow: 1.5", (0, 3): "Item: Cheese\nLow: 2",
                       (1, 1): "Item: Milk\nLow: 1\nHigh: "}
    cells = {(r.row_no, r.col_no): r.value for r in ml.load_workbook_cells(exported).collect()}
    assert cells == {(1, 1): "Price report", (2, 1): "Item", (2, 2): "Price", (3, 1): "Soy Oil", (3, 2): "1.25"}


def sheet_cells(spark, rows, spider="s"):
    data = [(spider, 1, 0, "Sheet1", 0, r, c, v) for r, c, v in rows]
    return spark.createDataFrame(data, ml.CELL_SCHEMA)


@pytest.mark.parametrize("n_rows,kept", [(15, 15), (16, 11)])
def test_head_tail_trim(spark, n_rows, kept):
    rows = [(r, 1, f"i{r}") for r in range(1, n_rows + 1)] + [(r, 2, "1") for r in range(1, n_rows + 1)]
    rows.append((3, 3, "x"))
    profiles = spark.createDataFrame([("s", "head_tail")], "spider string, sheet_trim string")
    out = ml.trim_workbook_sheets(sheet_cells(spark, rows), profiles)
    assert out.select("row_no").distinct().count() == kept


def test_head_tail_trim_drops_sparse_rows_first(spark):
    rows = [(r, 1, f"i{r}") for r in range(1, 25)] + [(r, 2, "1") for r in range(1, 25) if r % 2 == 0]
    profiles = spark.createDataFrame([("s", "head_tail")], "spider string, sheet_trim string")
    got = sorted({r.row_no for r in ml.trim_workbook_sheets(sheet_cells(spark, rows), profiles).collect()})
    assert got == [2, 4, 6, 8, 10, 12, 16, 18, 20, 22, 24]


def test_first_last_trim(spark):
    rows = [(1, 1, "Title"), (2, 1, "a"), (2, 2, "x"), (2, 3, "1"), (3, 1, "b"), (3, 2, "y"), (4, 3, "2")]
    profiles = spark.createDataFrame([("s", "first_last")], "spider string, sheet_trim string")
    got = sorted((r.row_no, r.col_no) for r in ml.trim_workbook_sheets(sheet_cells(spark, rows), profiles).collect())
    assert got == [(2, 1), (2, 3)]


def pdf(lines) -> bytes:
    stream = "BT /F1 9 Tf 40 780 Td 11 TL " + " ".join(f"({s}) '" for s in lines) + " ET"
    head = f"%PDF-1.4\n1 0 obj\n<< /Length {len(stream)} >>\nstream\n"
    return (head + stream + "\nendstream\nendobj\n%%EOF").encode("latin-1")


def test_pdf_elements_concat_and_title_chunks(spark):
    files = spark.createDataFrame(
        [("file:1", "s", pdf(["WEEKLY REPORT", "Report date: 11/27/2024", "", "Soy (crude) \\(x\\)  1.2 - 1.4  wtd 1.3"])),
         ("file:2", "s", b"garbage")], "doc_key string, spider string, content binary")
    el = dl.load_pdf_elements(files)
    rows = {(r.doc_key, r.pos): (r.kind, r.text, r.error) for r in el.collect()}
    assert rows[("file:1", 0)] == ("title", "WEEKLY REPORT", None)
    assert rows[("file:1", 2)][1] == "Soy (crude) (x)  1.2 - 1.4  wtd 1.3"
    assert rows[("file:2", 0)][2].startswith("ValueError")
    concat = {r.doc_key: r.content for r in dl.concat_elements(el).collect()}
    assert concat["file:1"].startswith("WEEKLY REPORTReport date")
    chunks = dl.chunk_by_title(el, max_chars=40, soft_max=30, combine_under=20).orderBy("chunk_no").collect()
    assert all(c.n_chars <= 40 for c in chunks)
    assert "".join(c.text for c in chunks).replace("\n\n", "") == concat["file:1"]


def words(text):
    return len(text.split())


def test_token_chunks_respect_budget_and_never_split_lines(spark):
    docs = spark.createDataFrame([("d1", "s", "a b c\nd e\nf g h i\nj"), ("d2", "s", "x y"), ("d3", "s", "")],
                                 "doc_key string, spider string, content string")
    got = {(r.doc_key, r.chunk_no): r.text for r in tk.chunk_by_tokens(docs, words, budget=5).collect()}
    assert got == {("d1", 0): "a b cd e", ("d1", 1): "f g h ij", ("d2", 0): "x y"}



@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "bb", "c"]), max_size=6).map(" ".join), min_size=0, max_size=8),
       st.integers(min_value=1, max_value=6))
def test_token_chunks_preserve_text(spark, lines, budget):
    content = "\n".join(lines)
    docs = spark.createDataFrame([("d", "s", content)], "doc_key string, spider string, content string")
    chunks = tk.chunk_by_tokens(docs, words, budget=budget).orderBy("chunk_no").collect()
    total = len(content.split())
    if total <= budget:
        assert [c.text for c in chunks] == ([content] if content else [])
    else:
        assert "".join(c.text for c in chunks) == content.replace("\n", "")
        for c in chunks:
            assert c.text != ""
            assert c.n_tokens <= budget or "\n" not in c.text


def test_a_large_batch_is_one_request_and_done_once_answered(spark):
    from pricewatch.operators import model as md
    rows = [(f"US{i}", "big", "big", f"item {i}", True) for i in range(450)] + [("US9", "small", "k", None, True)]
    members = spark.createDataFrame(rows, "sic string, spider string, batch_key string, specification string, routed boolean")
    texts = spark.createDataFrame([("big", "big", "page"), ("small", "k", "one"), ("small", "k", "two")],
                                  "spider string, batch_key string, content string")
    requests = md.model_requests(md.request_series(members), texts)
    assert {(r.spider, r.batch_key, len(r.specs), r.content) for r in requests.collect()} == {
        ("big", "big", 450, "page"), ("small", "k", 1, "one\n\ntwo")}
    answers = md.model_extract(requests.where("spider = 'big'"), lambda specs, text: '{"items": []}')
    assert [r.batch_key for r in md.pending_requests(requests, answers).collect()] == ["k"]


def test_attachments_are_stored_partitioned_by_source(spark, mailbox, scratch_dir):
    df, profiles = mailbox
    latest = spark.createDataFrame([("oils_mail", 1), ("dairy_mail", 3)], "spider string, message_id bigint")
    exported = ml.export_attachments(df, latest)
    trimmed = ml.trim_workbook_sheets(ml.load_workbook_cells(exported), profiles)
    path = f"{scratch_dir}/attachments"
    ml.write_attachments(exported, trimmed, path)
    files = spark.read.parquet(f"{path}/files")
    cells = spark.read.parquet(f"{path}/sheet_cells")
    assert sorted((r.spider, r.filename) for r in files.select("spider", "filename").collect()) == [
        ("dairy_mail", "a.csv"), ("dairy_mail", "b.csv")]
    assert {r.spider for r in cells.select("spider").collect()} == {"oils_mail"}
    assert [d for d in os.listdir(f"{path}/files") if d.startswith("spider=")] == ["spider=dairy_mail"]


def test_token_counts_match_the_vocabulary(spark, monkeypatch):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tk.default_tokenizer()).encode
    text = "<tr><td>Prime Strip Loin 60 lb</td>\n<td>$5.55</td></tr>\n\nCafé crème 1,445.00"
    docs = spark.createDataFrame([("d", "s", text), ("n", "s", None)], "doc_key string, spider string, content string")
    row, empty = tk.count_tokens(docs).orderBy("doc_key").collect()
    assert row.n_tokens == len(encode(text).ids)
    assert row.line_tokens == [len(encode(line).ids) for line in text.split("\n")]
    assert row.n_lines == 4 and empty.n_tokens is None
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError):
        tk.count_tokens(docs)


def test_a_stopped_run_of_the_model_keeps_its_answers(spark, scratch_dir):
    """Every batch is asked about once, although the first run breaks off after some slices."""
    from pricewatch import jobs
    from pricewatch.operators import model as md
    requests = spark.range(40).selectExpr("'s' as spider", "string(id) as batch_key", "array(named_struct('sic', string(id), 'specification', 'x')) as specs",
                                          "'text' as content")
    store, asked = f"{scratch_dir}/answers", spark.sparkContext.accumulator(0)

    def answer(specs, text):
        asked.add(1)
        return '{"items": []}'

    def stop(frame, model):
        if asked.value >= 20:
            raise KeyboardInterrupt
        return ask(frame, model)

    ask, md.model_extract = md.model_extract, stop
    try:
        with pytest.raises(KeyboardInterrupt):
            md.answer_in_slices(requests, store, answer, slice_requests=8)
    finally:
        md.model_extract = ask
    kept = jobs._read_store(spark, store).count()
    assert 20 <= kept == asked.value < 40
    md.answer_in_slices(md.pending_requests(requests, jobs._read_store(spark, store)), store, answer, slice_requests=8)
    answers = jobs._read_store(spark, store)
    assert answers.count() == answers.select("batch_key").distinct().count() == asked.value == 40


def test_all_keywords_are_found_in_one_pass():
    from pricewatch.functions.mail import mentioned
    assert mentioned("weekly soybean oil report", ["soy", "soybean oil", "oil", "corn", "weekly s", ""]) == {"soy", "soybean oil", "oil", "weekly s", ""}
    assert mentioned("", ["a"]) == mentioned("text", []) == set()


def test_words_are_counted_as_the_tokenizer_counts_texts():
    tokenizer = Tokenizer.from_file(tk.default_tokenizer())
    tokenizer.encode_special_tokens = True
    pick = random.Random(5)
    signs = [*"ab'sS1½é_ \t\n\r\x0b\x1c\x1f\x85\xa0\u2003<>.!漢", "  ", "\n\n", "'ll", "<|endoftext|>", " the", "</td>"]
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 30))) for _ in range(5000)]
    count = tk.WordCounter(tokenizer)
    assert tk.WordCounter.fits(tokenizer)
    assert count(texts) == [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]


def test_copies_of_a_document_are_counted_once(spark):
    docs = spark.createDataFrame([("page:1", "s", "a b\nc")] * 3 + [("page:2", "s", "a"), (None, "s", "b"), (None, "s", "b")],
                                 "doc_key string, spider string, content string")
    assert sorted(str(r.doc_key) for r in tk.count_tokens(docs, len, copies=True).collect()) == ["None", "page:1", "page:2"]
    assert tk.count_tokens(docs, len).count() == 6
    assert tk.chunk_by_tokens(docs, len, copies=True).count() == 3
