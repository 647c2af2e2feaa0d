"""Column helpers and the report's status rules, on rows the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from pricewatch.functions import text as T
from pricewatch.operators import reconcile as rc


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_answer_dates_in_every_form(spark):
    cases = {
        "2024-12-17": dt.date(2024, 12, 17),
        " 2024-12-17T00:00:00 ": dt.date(2024, 12, 17),
        "12/17/2024": dt.date(2024, 12, 17),
        "12/17/24": dt.date(2024, 12, 17),
        "13/12/2024": dt.date(2024, 12, 13),
        "17-Dec-24": dt.date(2024, 12, 17),
        "17-dec-24": dt.date(2024, 12, 17),
        "December 17, 2024": dt.date(2024, 12, 17),
        "december 7, 2024": dt.date(2024, 12, 7),
        "Dec 2024": None,
        "Week 50": None,
        "": None,
        "2024-02-30": None,
        None: None,
    }
    df = one_col(spark, list(cases)).select("s", T.parse_answer_date("s").alias("d"))
    got = {r.s: r.d for r in df.collect()}
    assert got == cases


def test_alert_dates(spark):
    cases = {"2024-11-30": dt.date(2024, 11, 30), "2024-11-30 00:00:00": dt.date(2024, 11, 30),
             "11/3/2024": dt.date(2024, 11, 3), "30/11/2024": None, "Nov 30": None}
    df = one_col(spark, list(cases)).select("s", T.parse_alert_date("s").alias("d"))
    assert {r.s: r.d for r in df.collect()} == cases


def test_prices_collapse_to_one_number(spark):
    rows = [([Decimal("1.5")],), ([Decimal("0.1"), Decimal("0.2")],), ([Decimal("1"), Decimal("2"), Decimal("3")],),
            ([],), (None,), ([Decimal("0.000001"), Decimal("0.000002")],)]
    df = spark.createDataFrame(rows, "p array<decimal(18,6)>").select(T.collapse_prices("p").alias("x"))
    assert [r.x for r in df.collect()] == [Decimal("1.5"), Decimal("0.15"), None, None, None, Decimal("0.000002")]


def test_price_text(spark):
    cases = {"$1,445.00": Decimal("1445"), " 2.5 ": Decimal("2.5"), "1.2345675": Decimal("1.234568"),
             "n/a": None, "": None, "-": None, ".5": Decimal("0.5")}
    df = one_col(spark, list(cases)).select("s", T.price_text_to_decimal("s").alias("p"))
    assert {r.s: r.p for r in df.collect()} == cases


def test_strip_handles_unicode_space_and_tabs(spark):
    df = one_col(spark, ["\t a b  ", "　", "x"]).select(T.clean_text("s").alias("c"))
    assert [r.c for r in df.collect()] == ["a b", None, "x"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["", " ", "\t", "a", " b ", "c\r", " d"]), max_size=8))
def test_normalized_lines_are_idempotent_and_stripped(spark, lines):
    text = "\n".join(lines)
    df = one_col(spark, [text]).select(T.normalize_lines("s").alias("n"))
    once = df.first().n
    twice = one_col(spark, [once]).select(T.normalize_lines("s").alias("n")).first().n
    assert once == twice
    assert all(line == line.strip() and line for line in once.split("\n")) or once == ""


def test_head_tail_keeps_each_line_once(spark):
    cases = {"": "", "a": "a", "a\nb": "a\nb", "a\nb\nc": "a\nb\nc", "a\nb\nc\nd": "a\nb\nd"}
    df = one_col(spark, list(cases)).select("s", T.head_tail_lines("s").alias("h"))
    assert {r.s: r.h for r in df.collect()} == cases


def reconcile_rows(spark, alerts, items, facts):
    a = spark.createDataFrame(alerts, "sic string, spider string, end_date date, end_date_raw string, price_frequency string")
    e = spark.createDataFrame(items, "sic string, response_id bigint, item_pos int, price decimal(18,6), "
                                     "price_date date, price_date_raw string")
    f = spark.createDataFrame(facts, "sic string, last_index_price decimal(18,6), specification string")
    return {(r.sic, r.spider): r for r in rc.reconcile(a, e, f).collect()}


def test_each_status_rule(spark):
    d = dt.date(2024, 12, 1)
    other = dt.date(2024, 11, 1)
    alerts = [(f"US{i}", "src", d, "2024-12-01", "weekly") for i in range(9)]
    items = [
        ("US0", 1, 0, Decimal("2"), d, "2024-12-01"),          # same date and price
        ("US1", 2, 0, Decimal("0"), other, "2024-11-01"),      # listed without a price
        ("US3", 3, 0, Decimal("2"), other, "2024-11-01"),      # same price, other date
        ("US4", 4, 0, Decimal("3"), d, "12/01/2024"),          # other price, same date
        ("US5", 5, 0, Decimal("3"), None, "Week 50"),          # both differ
        ("US6", 6, 0, Decimal("0"), d, "2024-12-01"),          # bundle wins over price 0
        ("US7", 7, 0, None, d, "2024-12-01"),                  # three prices: price missing, date same
        ("US8", 8, 0, Decimal("2"), None, ""),                 # date missing
    ]
    facts = [(f"US{i}", Decimal("2"), "Soy oil, Gulf") for i in range(9)]
    facts[6] = ("US6", Decimal("2"), "Bundle - oils")
    got = reconcile_rows(spark, alerts, items, facts)
    status = {k[0]: r.status for k, r in got.items()}
    assert status == {
        "US0": "All Good", "US1": "All Good", "US2": "Nothing Extracted",
        "US3": "Needs Attention: Same Price, Different Dates",
        "US4": "Needs Attention: Different Price, Same Dates",
        "US5": "Needs Attention: Different Price, Different Dates",
        "US6": "Bundle",
        "US7": "Needs Attention: Different Price, Same Dates",
        "US8": "Needs Attention: Same Price, Different Dates",
    }
    assert got[("US4", "src")].price_date == "2024-12-01"
    assert got[("US5", "src")].price_date == "Week 50"
    assert got[("US8", "src")].price_date is None
    assert {r.priority for r in got.values()} == {0, 1, 2, 3, 4, 5}


def test_missing_values_are_never_same_and_unrequested_answers_stay(spark):
    alerts = [("US1", "a", None, "soon", None), ("US2", None, None, None, None)]
    items = [("US1", 1, 0, Decimal("1"), None, "soon"), ("US9", 2, 0, Decimal("1"), None, "")]
    facts = [("US1", None, None)]
    got = reconcile_rows(spark, alerts, items, facts)
    assert got[("US1", "a")].status == "Needs Attention: Different Price, Same Dates"
    assert got[("US2", None)].status == "Nothing Extracted"
    assert got[("US9", None)].status == "Needs Attention: Different Price, Different Dates"


def test_duplicate_answers_fan_out(spark):
    d = dt.date(2024, 12, 1)
    got = rc.reconcile(
        spark.createDataFrame([("US1", "a", d, "2024-12-01", "daily")],
                              "sic string, spider string, end_date date, end_date_raw string, price_frequency string"),
        spark.createDataFrame([("US1", 1, 0, Decimal("1"), d, ""), ("US1", 2, 3, Decimal("2"), d, "")],
                              "sic string, response_id bigint, item_pos int, price decimal(18,6), price_date date, price_date_raw string"),
        spark.createDataFrame([("US1", Decimal("1"), "x")], "sic string, last_index_price decimal(18,6), specification string"),
    )
    assert sorted((r.response_id, r.status) for r in got.collect()) == [
        (1, "All Good"), (2, "Needs Attention: Different Price, Same Dates")]


def test_report_file_headings(spark, scratch_dir):
    df = spark.createDataFrame([("US1", "a", dt.date(2024, 1, 1), Decimal("1"), "2024-01-01", Decimal("1"), "daily",
                                 "All Good", "Corn, \"Gulf\"", 1, 1, 0)],
                               "sic string, spider string, end_date date, last_index_price decimal(18,6), price_date string, "
                               "most_recent_price decimal(18,6), price_frequency string, status string, specification string, "
                               "priority int, response_id bigint, item_pos int")
    path = f"{scratch_dir}/report"
    rc.write_report(df, path)
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert back.columns == ["sic", "spider", "Stable End Date", "Stable Last Price", "LLM Price Date", "LLM Price",
                            "price_frequency", "status", "specification"]
    assert back.first().specification == 'Corn, "Gulf"'
