"""Quote reading, series matching and category learning on rows the tests
build, plus checks that the plans keep their intended shape."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from pricewatch import jobs
from pricewatch.functions.closest import Item, Items
from pricewatch.operators import categorize as cz
from pricewatch.operators import routing as rt
from pricewatch.plans import audit
from pricewatch.sources.tables import Tables
from tests.conftest import data_dir
from tests.test_documents import workbook

CELLS = ("doc_key string, spider string, table_no int, table_name string, row_no int, col_no int, "
         "header string, value string, default_date string")


def cells(spark, table, doc="page:1", name="Cuts - Weekly", table_no=0, default="12/01/2024"):
    header, *rows = table
    data = [(doc, "s", table_no, name, r, c, header[c], v, default)
            for r, row in enumerate(rows, start=2) for c, v in enumerate(row)]
    return spark.createDataFrame(data, CELLS)


def test_csv_and_workbook_downloads_are_read(spark):
    sheets = {"Gulf": {(1, 1): "Week ending 12/06/2024", (2, 1): "Item", (2, 2): "Price", (3, 1): "Soy Oil", (3, 2): 1.25},
              "Rail": {(1, 1): "Item", (1, 2): "Price", (2, 1): "Soy Oil", (2, 2): 1.5}}
    files = spark.createDataFrame(
        [(1, "s", "r/a.csv", b"Item,Date,Price\nLard,12/01/2024,0.5\n"), (2, "s", "r/b.xlsx", workbook(sheets)),
         (3, "s", "r/c.xlsx", b"broken"), (4, "s", "r/d.pdf", b"anything")],
        "file_id long, spider string, path string, content binary")
    quotes = audit.file_quotes(audit.download_files(files), lambda data: [("text", "Corn  1 - 3  wtd 2.5")])
    assert sorted((r.doc_key, r.table_no, r.item, r.quote_date, r.prices) for r in quotes.collect()) == [
        ("file:1", 0, "Lard", dt.date(2024, 12, 1), [Decimal("0.5")]),
        ("file:2", 0, "Soy Oil", dt.date(2024, 12, 6), [Decimal("1.25")]),
        ("file:2", 1, "Soy Oil", None, [Decimal("1.5")]),
        ("file:4", 0, "Corn", None, [Decimal("2.5")])]


def test_categories_follow_places_and_exist_without_labels(spark):
    guide = spark.createDataFrame([("fats", "Animal Fats", False), ("fats-int", "Animal Fats, International", True),
                                   ("meals", "Oilseed Meals", False), ("organic", "Organic and Non-GMO", False)],
                                  "category string, title string, international boolean")
    texts = ["Animal tallow, Poland", "Animal tallow, Black drum, Chicago", "Oilseed cake", "Organic corn", None, "Animal fats, Albuquerque, New Mexico",
             "Turkey fats, Georgia"]
    series = spark.createDataFrame(list(enumerate(texts)), "sic string, text string")
    none = spark.createDataFrame([], "sic string, category string, assigned_by string, assigned_at timestamp")
    found = {int(r.sic): r.category for r in cz.categorize(series, none, guide).collect()}
    assert found.pop(4) in ("fats", "meals")
    assert found == {0: "fats-int", 1: "fats", 2: "meals", 3: "organic", 5: "fats", 6: "fats"}


def quotes_of(spark, rows):
    data = [("page:1", "s", t, name, r, item, d, [Decimal(p)]) for t, name, r, item, d, p in rows]
    return spark.createDataFrame(data, "doc_key string, spider string, table_no int, table_name string, row_no int, "
                                       "item string, quote_date date, prices array<decimal(18,6)>")


def specs_of(spark, rows):
    return spark.createDataFrame([(sic, "s", "b", "page:1", spec, freq) for sic, spec, freq in rows],
                                 "sic string, spider string, batch_key string, doc_key string, specification string, "
                                 "frequency string")


def test_the_search_for_the_closest_item_ends_early():
    items = Items([Item(0, None, f"corn grade{i} lot{i % 50}") for i in range(5000)])
    assert items.closest("corn grade77 lot27") == (1.0, Item(0, None, "corn grade77 lot27"))
    assert items.compared <= 200


def test_categories_hold_out_accuracy(spark):
    """Hiding a random fifth of labelled series, at least 80% get their label back."""
    t = Tables(spark, data_dir("sf0.1"))
    wl = jobs._work_list(spark, data_dir("sf0.1"), keep_batch_by=True)
    enriched = jobs.enrich_alerts(spark, data_dir("sf0.1"))
    series = cz.category_series(wl, enriched).cache()
    labels = {r.sic: r.category for r in series.join(rt.latest_category(t.category_assignments), "sic").collect()}
    sics = sorted(labels)
    random.Random(11).shuffle(sics)
    hidden = sics[: len(sics) // 5]
    train = t.category_assignments.where(~F.col("sic").isin(hidden))
    pred = {r.sic: r.category for r in cz.categorize(series, train, t.guide_categories).collect()}
    accuracy = sum(pred[s] == labels[s] for s in hidden) / len(hidden)
    assert accuracy >= 0.8
    valid = {r.category for r in t.guide_categories.collect()}
    assert set(pred.values()) <= valid


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_jobs_stay_on_the_jvm(spark):
    root = data_dir("sf0.01")
    for job in (jobs.reconcile_report, jobs.build_work_list, jobs.validate_model_items, jobs.source_coverage):
        plan = plan_of(job(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_snapshot_scans_prune_columns_and_push_filters(spark):
    plan = plan_of(jobs.pair_batches_with_snapshots(spark, data_dir("sf0.01")))
    scan = [line for line in plan.split("\n") if "snapshots" in line and "FileScan" in line]
    assert scan and all("html" not in line for line in scan)
    assert any("status_code" in line and "PushedFilters" in line for line in scan)
