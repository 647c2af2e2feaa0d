"""File readers: the raw forms of the inputs read back as the tables the
jobs take.  Every file below is made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile

from pricewatch.operators import alerts as al
from pricewatch.operators import mail as ml
from pricewatch.operators import pages as pg
from pricewatch.sources import files as fs


def folder():
    return tempfile.mkdtemp(prefix="sources-")


def test_alert_csv_with_padded_header_and_values(spark):
    d = folder()
    with open(os.path.join(d, "alerts.csv"), "w") as f:
        f.write(" sic , spider ,end_date, price_frequency ,note\n")
        f.write("US1 , Meat_Board  ,2024-11-30,weekly ,x\n")
        f.write("US1 , Meat_Board  ,2024-11-30,weekly ,y\n")
        f.write("US2,nan,11/3/2024,daily,\n")
    clean = al.clean_alerts(fs.read_alerts_csv(spark, d))
    rows = sorted((r.sic, r.spider, str(r.end_date), r.price_frequency) for r in clean.collect())
    assert rows == [("US1", "meat_board", "2024-11-30", "weekly"), ("US2", "nan", "2024-11-03", "daily")]


def test_catalog_and_matchings_json(spark):
    d = folder()
    with open(os.path.join(d, "catalog.json"), "w") as f:
        json.dump([{"index_code": "US1", "specification": "Soy oil", "delivery_point": "Gulf",
                    "last_index_price": 31.200000000000003, "index_price_end_date": "2024-11-30T00:00:00Z",
                    "index_provider_id": {"name": "Oils", "id": 3}}], f)
    with open(os.path.join(d, "matchings.json"), "w") as f:
        json.dump([{"matching_id": 1, "chain_index": 2, "index_details_id": {"index_code": "US1"},
                    "scrape_details_id": {"description": "77\tSoy Oil Crude\tavg", "id": 9}}], f)
    cat = fs.read_catalog_json(spark, os.path.join(d, "catalog.json"))
    facts = al.catalog_facts(cat).first()
    assert (facts.specification, str(facts.last_index_price), facts.index_price_end_date, facts.provider_name) == (
        "Soy oil, Gulf", "31.200000", "2024-11-30", "Oils")
    wording = al.latest_wording(fs.read_matchings_json(spark, os.path.join(d, "matchings.json"))).first()
    assert wording.scrape_id == "Soy Oil Crude-avg"


def test_saved_pages_reports_and_mail_folders(spark):
    d = folder()
    os.makedirs(os.path.join(d, "pages"))
    with open(os.path.join(d, "pages", "a.html"), "w") as f:
        f.write("<!DOCTYPE html><table><tr><th>Item</th><th>Price</th></tr><tr><td>Soy</td><td>1</td></tr></table>")
    pages = fs.read_saved_pages(spark, os.path.join(d, "pages"), spider="oils")
    profiles = spark.createDataFrame([("oils", [], False, "all_tables")],
                                     "spider string, extra_drop_tags array<string>, cap_rows boolean, content_mode string")
    assert pg.all_tables_text(pages, profiles).first().content == "Item\nPrice\nSoy\n1"
    os.makedirs(os.path.join(d, "mail"))
    for n in (7, 12):
        with open(os.path.join(d, "mail", f"{n:06d}.eml"), "wb") as f:
            f.write(f"From: desk@example.test\nSubject: oils report {n}\n\nbody {n}\n".encode())
    archive = fs.read_mail_folder(spark, os.path.join(d, "mail"))
    got = sorted((r.message_id, r.subject) for r in ml.scan_messages(archive).collect())
    assert got == [(7, "oils report 7"), (12, "oils report 12")]
    reports = fs.read_report_files(spark, os.path.join(d, "pages"), spider="oils")
    assert reports.select("path", "content").first().content.startswith(b"<!DOCTYPE")
