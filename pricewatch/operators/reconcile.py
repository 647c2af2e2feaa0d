"""Reconciliation: stored price and date versus the latest published ones.

Each alert meets the extracted answers for its series (full outer join on
``sic``: unanswered alerts and unrequested answers both stay) and the
catalog facts of the alerted series.  A six-way status then says what
disagrees, ranked by a fixed priority.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.text import blank_to_null

# Report statuses with their severity priority (higher is more severe).
STATUS_PRIORITY = {
    "Needs Attention: Different Price, Different Dates": 5,
    "Needs Attention: Different Price, Same Dates": 4,
    "Needs Attention: Same Price, Different Dates": 3,
    "Bundle": 2,
    "All Good": 1,
    "Nothing Extracted": 0,
}
UNKNOWN_PRIORITY = 99

REPORT_COLUMNS = (
    "sic", "spider", "end_date", "last_index_price", "price_date", "most_recent_price",
    "price_frequency", "status", "specification",
)

# Column headings of the report file.
REPORT_HEADINGS = {
    "end_date": "Stable End Date",
    "last_index_price": "Stable Last Price",
    "price_date": "LLM Price Date",
    "most_recent_price": "LLM Price",
}


def status_column(spec, price, stored_price, same_date, extracted) -> F.Column:
    """The first rule that holds: bundle; price 0 ("listed without price")
    or same date and price; nothing extracted; same price only; same date
    only; otherwise both differ.  A missing value is never "same"."""
    same_price = F.coalesce(price == stored_price, F.lit(False))
    return (
        F.when(F.coalesce(spec.contains("Bundle"), F.lit(False)), "Bundle")
        .when(F.coalesce(price == 0, F.lit(False)) | (same_date & same_price), "All Good")
        .when(~extracted, "Nothing Extracted")
        .when(same_price & ~same_date, "Needs Attention: Same Price, Different Dates")
        .when(same_date & ~same_price, "Needs Attention: Different Price, Same Dates")
        .otherwise("Needs Attention: Different Price, Different Dates")
    )


def priority_column(status) -> F.Column:
    entries = []
    for k, v in STATUS_PRIORITY.items():
        entries += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*entries), status), F.lit(UNKNOWN_PRIORITY))


def answer_date_text(price_date, price_date_raw) -> F.Column:
    """The answer's date as compared and reported: ISO text when it parsed,
    else the raw text (blank counts as missing)."""
    return F.coalesce(F.date_format(price_date, "yyyy-MM-dd"), blank_to_null(price_date_raw))


def reconcile(clean_alerts: DataFrame, extracted: DataFrame, enriched: DataFrame,
              ids: tuple = ("response_id", "item_pos")) -> DataFrame:
    """The discrepancy report with ``priority`` and the ``ids`` columns that
    say which extracted row a report row came from.

    ``extracted`` holds extracted items (``sic, price, price_date,
    price_date_raw`` and the ``ids``); a report row counts as extracted when
    its first id is present.  ``enriched`` supplies the stored price and
    catalog specification of alerted series (``enrich_alerts`` rows or
    ``alerted_facts``).
    """
    a = clean_alerts.select("sic", "spider", "end_date", "end_date_raw", "price_frequency").alias("a")
    e = extracted.select(
        "sic", *ids,
        F.col("price").alias("most_recent_price"),
        answer_date_text(F.col("price_date"), F.col("price_date_raw")).alias("price_date"),
    ).alias("e")
    facts = enriched.select("sic", "last_index_price", "specification").distinct()
    j = a.join(e, F.col("a.sic") == F.col("e.sic"), "full").select(
        F.coalesce(F.col("a.sic"), F.col("e.sic")).alias("sic"),
        "a.spider", "a.end_date", "a.end_date_raw", "a.price_frequency",
        *[f"e.{c}" for c in ids], "e.most_recent_price", "e.price_date",
    )
    j = j.join(facts, "sic", "left")
    end_text = F.coalesce(F.date_format("end_date", "yyyy-MM-dd"), F.col("end_date_raw"))
    same_date = F.coalesce(end_text == F.col("price_date"), F.lit(False))
    status = status_column(
        F.col("specification"), F.col("most_recent_price"), F.col("last_index_price"),
        same_date, F.col(ids[0]).isNotNull(),
    )
    return j.withColumn("status", status).withColumn("priority", priority_column(F.col("status"))).select(
        *REPORT_COLUMNS, F.col("priority").cast("int").alias("priority"), *ids
    )


def rank_by_severity(report: DataFrame) -> DataFrame:
    """Most severe first; ties by series code for a stable order."""
    return report.orderBy(F.desc("priority"), F.asc_nulls_last("sic"), F.asc_nulls_last("spider"))


def report_for_file(report: DataFrame) -> DataFrame:
    """The nine report columns with the file's headings."""
    return report.select(*REPORT_COLUMNS).withColumnsRenamed(REPORT_HEADINGS)


def write_report(report: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the report as headed CSV (a folder of part files)."""
    report_for_file(report).write.mode(mode).option("header", True).option("escape", '"').csv(path)


def status_summary_by_source(report: DataFrame) -> DataFrame:
    """Report rows and distinct series per (source, status)."""
    return report.groupBy("spider", "status").agg(
        F.max("priority").alias("priority"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("sic").alias("n_series"),
    )


def source_coverage(clean: DataFrame, enriched: DataFrame, work_list: DataFrame,
                    batches: DataFrame, paired: DataFrame, answered_batches: DataFrame) -> DataFrame:
    """Per alerted source (null included): how many alerts survive each stage.

    Every stage is counted by its own partial aggregation, then the small
    per-source counts are joined null-safely on ``spider``.
    """
    def per_source(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("spider").agg(F.count(F.lit(1)).alias(name))

    base = per_source(clean, "n_alerts")
    stages = [
        per_source(enriched, "n_enriched"),
        per_source(work_list.where(F.col("routed")), "n_routed"),
        per_source(batches, "n_batches"),
        per_source(paired.where(F.col("snapshot_id").isNotNull()), "n_with_page"),
        per_source(answered_batches, "n_answered"),
    ]
    out = base
    names = ["n_alerts"]
    for s in stages:
        name = s.columns[1]
        s = s.withColumnRenamed("spider", "_s")
        out = out.join(s, out["spider"].eqNullSafe(s["_s"]), "left").drop("_s")
        names.append(name)
    return out.select("spider", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


# ---- reference SQL (DuckDB), used by the tests to check the jobs above ------------------

def _parts():
    from pricewatch.operators.alerts import CATALOG_FACTS_SQL, CLEAN_ALERTS_SQL
    from pricewatch.operators.answers import BATCH_STATE_SQL, VALIDATE_MODEL_ITEMS_BODY_SQL
    return CLEAN_ALERTS_SQL, CATALOG_FACTS_SQL, VALIDATE_MODEL_ITEMS_BODY_SQL, BATCH_STATE_SQL


_CLEAN, _FACTS, _ITEMS, _STATE = _parts()

RECONCILE_BODY_SQL = f"""
clean AS ({_CLEAN}),
facts AS (SELECT * FROM ({_FACTS}) WHERE sic IN (SELECT sic FROM clean)),
{_ITEMS},
state AS ({_STATE}),
extracted AS (
  SELECT i.sic, i.response_id, i.item_pos, i.price AS most_recent_price,
         coalesce(strftime(i.price_date, '%Y-%m-%d'), nullif(i.price_date_raw, '')) AS price_date
  FROM items i JOIN state s ON i.response_id = s.current_response_id
),
joined AS (
  SELECT coalesce(a.sic, e.sic) AS sic, a.spider, a.end_date, a.end_date_raw, a.price_frequency,
         e.response_id, e.item_pos, e.most_recent_price, e.price_date
  FROM clean a FULL OUTER JOIN extracted e ON a.sic = e.sic
),
report AS (
  SELECT j.*, f.last_index_price, f.specification,
         coalesce(coalesce(strftime(j.end_date, '%Y-%m-%d'), j.end_date_raw) = j.price_date, false) AS same_date,
         coalesce(j.most_recent_price = f.last_index_price, false) AS same_price
  FROM joined j LEFT JOIN facts f ON j.sic = f.sic
),
statused AS (
  SELECT *, CASE
      WHEN coalesce(strpos(specification, 'Bundle') > 0, false) THEN 'Bundle'
      WHEN coalesce(most_recent_price = 0, false) OR (same_date AND same_price) THEN 'All Good'
      WHEN response_id IS NULL THEN 'Nothing Extracted'
      WHEN same_price AND NOT same_date THEN 'Needs Attention: Same Price, Different Dates'
      WHEN same_date AND NOT same_price THEN 'Needs Attention: Different Price, Same Dates'
      ELSE 'Needs Attention: Different Price, Different Dates' END AS status
  FROM report
),
reconciled AS (
  SELECT sic, spider, end_date, last_index_price, price_date, most_recent_price, price_frequency, status,
         specification,
         CAST(CASE status WHEN 'Needs Attention: Different Price, Different Dates' THEN 5
              WHEN 'Needs Attention: Different Price, Same Dates' THEN 4
              WHEN 'Needs Attention: Same Price, Different Dates' THEN 3
              WHEN 'Bundle' THEN 2 WHEN 'All Good' THEN 1 WHEN 'Nothing Extracted' THEN 0 ELSE 99 END AS INTEGER)
           AS priority,
         response_id, item_pos
  FROM statused
)
"""

RECONCILE_REPORT_SQL = f"""
WITH {RECONCILE_BODY_SQL}
SELECT * FROM reconciled
"""

STATUS_SUMMARY_BY_SOURCE_SQL = f"""
WITH {RECONCILE_BODY_SQL}
SELECT spider, status, max(priority) AS priority, count(*) AS n_rows, count(DISTINCT sic) AS n_series
FROM reconciled GROUP BY spider, status
"""


def _coverage_parts():
    from pricewatch.operators.alerts import ENRICH_ALERTS_SQL
    from pricewatch.operators.answers import CHECKED_RESPONSES_SQL
    from pricewatch.operators.snapshots import PAIR_BATCHES_BODY_SQL
    return ENRICH_ALERTS_SQL, CHECKED_RESPONSES_SQL, PAIR_BATCHES_BODY_SQL


_ENRICH, _CHECKED, _PAIRED = _coverage_parts()

SOURCE_COVERAGE_SQL = f"""
WITH {_PAIRED},
clean AS ({_CLEAN}),
checked AS ({_CHECKED}),
state AS ({_STATE}),
srcs AS (SELECT DISTINCT spider FROM clean)
SELECT s.spider,
  (SELECT count(*) FROM clean x WHERE x.spider IS NOT DISTINCT FROM s.spider) AS n_alerts,
  (SELECT count(*) FROM enriched x WHERE x.spider IS NOT DISTINCT FROM s.spider) AS n_enriched,
  (SELECT count(*) FROM work_list x WHERE x.routed AND x.spider IS NOT DISTINCT FROM s.spider) AS n_routed,
  (SELECT count(*) FROM batches x WHERE x.spider IS NOT DISTINCT FROM s.spider) AS n_batches,
  (SELECT count(*) FROM paired x WHERE x.snapshot_id IS NOT NULL AND x.spider IS NOT DISTINCT FROM s.spider)
    AS n_with_page,
  (SELECT count(*) FROM batches x JOIN state t ON x.spider = t.spider AND x.batch_key = t.batch_key
   WHERE t.answered AND x.spider IS NOT DISTINCT FROM s.spider) AS n_answered
FROM srcs s
"""
