"""A whole run over a few tables built by hand, with one web, one file and two
mail sources; some of their documents are broken on purpose."""

from __future__ import annotations

import base64
import json
from decimal import Decimal
from email.message import EmailMessage

import pytest
from pyspark.sql import functions as F

from pricewatch import jobs
from tests.conftest import data_dir


def pdf(*lines: str) -> bytes:
    return b"%PDF-1.4\nstream\n" + "\n".join(f"({line}) Tj" for line in lines).encode() + b"\nendstream"


def page(*rows: tuple[str, str, str]) -> str:
    cells = "".join(f"<tr><td>{item}<td><b>{price}</b><td>{day}" for item, price, day in rows)
    return f"<!DOCTYPE html><p>Updated <b>today</p><table><tr><th>Item<th>Price<th>Date{cells}</table>"


def mail(keyword: str, name: str, kind: str, content: bytes) -> bytes:
    message = EmailMessage()
    message["Subject"], message["From"] = f"Prices of {keyword}", "reports@publisher.test"
    message.set_content("See the attached report.")
    message.add_attachment(content, *kind.split("/"), filename=name)
    return bytes(message)


WORKBOOK = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
SERIES = {  # sic: source, URL, wording, stored price and date
    "US1": ("webco", "http://w/a", "Soy Oil", 1.5, "2024-12-01"), "US2": ("webco", "http://w/a", "Corn Meal", 2.0, "2024-12-01"),
    "US3": ("webco", "http://w/b", "Wheat", 3.0, "2024-12-01"), "US4": ("fileco", "http://f/a.pdf", "Lard", 1.5, "2024-11-30"),
    "US5": ("fileco", "http://f/b.pdf", "Tallow", 1.0, "2024-12-01"), "US6": ("mailco", None, "Butter", 4.0, "2024-12-01"),
    "US7": ("brokenco", None, "Cheese", 5.0, "2024-12-01"), "US8": ("webco", "http://w/none", "Rice", 6.0, "2024-12-01"),
    "US9": ("webco", "http://w/a", None, 7.0, "2024-12-01"),
}


@pytest.fixture(scope="module")
def tables(spark, scratch_dir):
    root, at = f"{scratch_dir}/hand-built", "2024-12-0{}T08:00:00Z"
    rows = {name: [] for name in ("model_responses", "guide_categories", "category_assignments")}
    rows["source_profiles"] = [
        {"spider": spider, "channel": channel, "batch_by": by, "mail_keyword": keyword, "content_mode": mode, "cap_rows": False, "extra_drop_tags": []}
        for spider, channel, by, keyword, mode in [("webco", "web", "url", None, "page_text"), ("fileco", "web", "url", None, "document"),
                                                   ("mailco", "mail", "source", "dairy", "attachment"), ("brokenco", "mail", "source", "cheese", "attachment")]]
    rows["alerts"] = [{"sic": sic, "spider": s[0], "end_date": s[4], "price_frequency": "daily"} for sic, s in SERIES.items()]
    rows["series_catalog"] = [{"index_code": sic, "specification": f"catalog {sic}", "price_update_url": s[1], "last_index_price": s[3],
                               "index_price_end_date": f"{s[4]}T00:00:00Z"} for sic, s in SERIES.items()]
    rows["scrape_matchings"] = [{"matching_id": i, "chain_index": 1, "index_details_id": {"index_code": sic}, "created_at": at.format(1),
                                 "scrape_details_id": {"description": f"{i}\t{s[2]}", "id": i}} for i, (sic, s) in enumerate(SERIES.items()) if s[2]]
    rows["snapshots"] = [
        {"snapshot_id": i, "spider": "webco", "batch_key": url, "url": url, "fetched_at": at.format(day), "loaded_at": at.format(day), "status_code": 200, "html": html}
        for i, url, day, html in [(1, "http://w/a", 2, page(("Soy Oil", "$1.50", "12/01/2024"), ("corn  meal", "2.5", "12/02/2024"))),
                                  (2, "http://w/b", 2, page(("Wheat", "3", "12/01/2024"))), (3, "http://w/b", 3, "<table><tr><td <b>&#x;</")]]
    good = pdf("Report date: 12/01/2024", "Lard  1.00 - 2.00  wtd 1.50")
    rows["downloads"] = [
        {"file_id": i, "spider": "fileco", "url": url, "path": url[9:], "fetched_at": at.format(day), "content": base64.b64encode(content).decode()}
        for i, url, day, content in [(11, "http://f/a.pdf", 2, good), (12, "http://f/b.pdf", 2, good), (13, "http://f/b.pdf", 3, good[:-12])]]
    table = b"Item,Date,Price\nButter,12/01/2024,4\nCheese,12/01/2024,5\n"
    rows["mail_archive"] = [
        {"message_id": i, "mailbox": "in", "received_at": at.format(2), "raw": base64.b64encode(raw).decode()}
        for i, raw in [(21, mail("dairy", "a.csv", "text/csv", table)), (22, mail("cheese", "b.csv", "text/csv", table)),
                       (23, mail("cheese", "c.xlsx", WORKBOOK, b"PK broken"))]]
    for name, found in rows.items():
        schema = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").schema
        texts = spark.createDataFrame([(json.dumps(row),) for row in found], "text string")
        texts.select(F.from_json("text", schema).alias("row")).select("row.*").write.parquet(f"{root}/{name}.parquet")
    return root


def test_every_status_price_and_date(spark, tables):
    report = {r.sic: (r.status, r.most_recent_price, r.price_date) for r in jobs.commodity_price_audit(spark, tables).collect()}
    day = "2024-12-01"
    nothing = ("Nothing Extracted", None, None)
    assert report == {
        "US1": ("All Good", Decimal("1.5"), day),
        "US2": ("Needs Attention: Different Price, Different Dates", Decimal("2.5"), "2024-12-02"),
        "US4": ("Needs Attention: Same Price, Different Dates", Decimal("1.5"), day),
        "US6": ("All Good", Decimal("4"), day),
        **dict.fromkeys(("US3", "US5", "US7", "US8", "US9"), nothing)}


def test_broken_documents_are_reported_with_the_last_good_one(spark, tables):
    found = {r.sic: (r.reason, r.doc_id, r.fallback_id, (r.error or "").split(":")[0]) for r in jobs.extraction_failures(spark, tables).collect()}
    assert found == {"US3": ("no quotes", 3, 2, ""), "US5": ("unreadable", 13, 12, "ValueError"), "US7": ("unreadable", 23, 22, "BadZipFile"),
                     "US8": ("no document", None, None, ""), "US9": ("no wording", None, None, "")}
