"""Choosing the saved page each web batch is read from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def good_snapshots(snapshots: DataFrame) -> DataFrame:
    """Status-200 snapshots without the page body (the body is only read by
    parsing steps, after they have narrowed the rows)."""
    return snapshots.where(F.col("status_code") == 200).select(
        "snapshot_id", "spider", "batch_key", "url", "fetched_at"
    )


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Per (spider, batch_key), the status-200 snapshot with the greatest
    ``fetched_at`` (ties by greatest id).  Re-delivered copies of a row are
    identical, so they cannot change the pick; ``max_by`` aggregates
    partially, so the one hot page does not pile up in one task."""
    s = good_snapshots(snapshots)
    order = F.struct("fetched_at", "snapshot_id")
    return s.groupBy("spider", "batch_key").agg(
        F.max_by(F.struct("snapshot_id", "url", "fetched_at"), order).alias("_s")
    ).select("spider", "batch_key", "_s.snapshot_id", "_s.url", "_s.fetched_at")


def pair_batches_with_snapshots(batches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Web batches (not file downloads) with their latest good page; batches
    without one keep null snapshot fields."""
    web = batches.where((F.col("channel") == "web") & (F.col("content_mode") != "document"))
    return web.select("spider", "batch_key", "n_specs").join(
        latest_snapshot(snapshots), ["spider", "batch_key"], "left"
    )


# ---- reference SQL (DuckDB), used by the tests to check the jobs above ------------------

def _batches_sql() -> str:
    from pricewatch.operators.routing import BATCHES_BODY_SQL
    return BATCHES_BODY_SQL


LATEST_SNAPSHOT_SQL = """
SELECT spider, batch_key,
       arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id,
       arg_max(url, (fetched_at, snapshot_id)) AS url,
       max(fetched_at) AS fetched_at
FROM snapshots WHERE status_code = 200
GROUP BY spider, batch_key
"""

PAIR_BATCHES_BODY_SQL = f"""{_batches_sql()},
latest_snapshot AS ({LATEST_SNAPSHOT_SQL}),
paired AS (
  SELECT b.spider, b.batch_key, b.n_specs, s.snapshot_id, s.url, s.fetched_at
  FROM batches b LEFT JOIN latest_snapshot s ON b.spider = s.spider AND b.batch_key = s.batch_key
  WHERE b.channel = 'web' AND b.content_mode <> 'document'
)
"""

PAIR_BATCHES_WITH_SNAPSHOTS_SQL = f"""
WITH {PAIR_BATCHES_BODY_SQL}
SELECT * FROM paired
"""
