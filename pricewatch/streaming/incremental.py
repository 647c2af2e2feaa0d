"""Incremental versions of the audit's bookkeeping, on Structured Streaming.

Saved pages, model answers and mail arrive over time.  These jobs read the
landing folder of a table as a stream and keep their result current:

* latest good page per batch, current answer per series and newest message
  per mail source are streaming aggregations (``max_by``) whose state Spark
  keeps in the checkpoint; each trigger emits the complete (small, one row
  per key) result;
* validated answer items are stateless per response and are written per
  micro-batch, with rejects going to a quarantine table;
* the discrepancy report keeps each batch's current answer as versioned
  state and re-emits the report after every micro-batch.

No watermark is set: a late row must still replace the current one when it
is newer, however late it arrives, and the state is one row per key (batch,
series or source), so it grows with the number of keys, not with the rows.

Every micro-batch writes to ``<output>/batch_id=<n>`` with overwrite, so a
replay after a failure rewrites the same files instead of adding rows, and
the checkpoint decides which input is new.  Checkpoints and outputs live
under the cluster's ``spark.checkpoint.dir`` unless the caller names them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewatch.operators import answers as an
from pricewatch.operators import mail as ml
from pricewatch.operators import reconcile as rc
from pricewatch.operators.snapshots import latest_snapshot
from pricewatch.session import checkpoint_dir
from pricewatch.sources.tables import table_path


# ---- locations and versioned outputs ------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def committed_versions(spark: SparkSession, output: str) -> list[int]:
    """Batch ids with a completely written version under ``output``."""
    fs, p = _fs(spark, output)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_version(df: DataFrame, output: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")


def read_latest(spark: SparkSession, output: str, schema: str, below: int | None = None) -> DataFrame:
    """The newest committed version (optionally older than ``below``), or an
    empty frame of ``schema`` when there is none."""
    versions = [v for v in committed_versions(spark, output) if below is None or v < below]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output}/batch_id={versions[-1]}")


def read_all_versions(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Union of every committed per-batch output."""
    versions = committed_versions(spark, output)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{output}/batch_id={v}" for v in versions])


def locations(spark: SparkSession, job: str, source_root: str) -> tuple[str, str]:
    """(checkpoint, output) folders of ``job`` over one source folder."""
    key = hashlib.sha1(os.path.abspath(source_root).encode()).hexdigest()[:12]
    base = f"{checkpoint_dir(spark).rstrip('/')}/pricewatch-streams/{job}/{key}"
    return f"{base}/checkpoint", f"{base}/output"


def read_stream(spark: SparkSession, root: str, name: str, max_files: int = 1000) -> DataFrame:
    """Table ``name`` of ``root`` as a file stream: a folder of part files, or
    one Parquet file.  A batch reads ``max_files`` files at most, so a
    backlog is worked off in steps."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory():
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- latest good page per batch --------------------------------------------------------------

SNAPSHOT_SCHEMA = "spider string, batch_key string, snapshot_id bigint, url string, fetched_at timestamp"


def latest_snapshots_stream(snapshots: DataFrame, checkpoint: str, output: str) -> StreamingQuery:
    """Keeps, per (spider, batch_key), the status-200 page with the greatest
    ``fetched_at`` (then id).  A late page replaces the current one only
    when it is newer by ``fetched_at``; re-delivered copies change nothing."""
    agg = latest_snapshot(snapshots)
    return (
        agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_version(df, output, batch_id))
        .trigger(availableNow=True).start()
    )


# ---- validated answer items --------------------------------------------------------------------

ITEM_SCHEMA = (
    "response_id bigint, spider string, batch_key string, requested_at timestamp, item_pos int, "
    "sic string, prices array<decimal(18,6)>, price decimal(18,6), price_date date, price_date_raw string"
)
REJECT_SCHEMA = "response_id bigint, spider string, batch_key string, requested_at timestamp, reason string"


def validated_items_stream(responses: DataFrame, checkpoint: str, output: str) -> StreamingQuery:
    """Validates answers as they are stored: accepted items go to
    ``output/items``, rejected responses with their reason to
    ``output/quarantine``."""

    def emit(df: DataFrame, batch_id: int) -> None:
        checked = an.checked_responses(df).persist()
        write_version(an.explode_items(checked), f"{output}/items", batch_id)
        write_version(an.rejected_responses(checked), f"{output}/quarantine", batch_id)
        checked.unpersist()

    return (
        responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
        .trigger(availableNow=True).start()
    )


# ---- current answer per series -------------------------------------------------------------------

ANSWER_SCHEMA = (
    "sic string, response_id bigint, requested_at timestamp, price decimal(18,6), price_date date, "
    "price_date_raw string"
)


def latest_answers_stream(responses: DataFrame, checkpoint: str, output: str) -> StreamingQuery:
    """Keeps, per series, the item of the newest answer (greatest
    ``requested_at``, then response id, then item position); an older
    answer arriving late never replaces a newer one."""
    items = an.explode_items(an.checked_responses(responses))
    agg = items.groupBy("sic").agg(F.max_by(
        F.struct("response_id", "requested_at", "price", "price_date", "price_date_raw"),
        F.struct("requested_at", "response_id", "item_pos"),
    ).alias("_a")).select("sic", "_a.*")
    return (
        agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_version(df, output, batch_id))
        .trigger(availableNow=True).start()
    )


# ---- newest message per mail source ------------------------------------------------------------

MESSAGE_SCHEMA = "spider string, message_id bigint, received_at timestamp, subject string"


def source_messages_stream(archive: DataFrame, profiles: DataFrame, checkpoint: str,
                           output: str) -> StreamingQuery:
    """Keeps each mail source's matching message latest in mailbox order,
    whatever order mail is archived in."""
    latest = ml.latest_source_message(ml.filter_messages(archive, profiles))
    return (
        latest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_version(df, output, batch_id))
        .trigger(availableNow=True).start()
    )


# ---- discrepancy report ----------------------------------------------------------------------------

CURRENT_SCHEMA = "spider string, batch_key string, requested_at timestamp, response_id bigint"
REPORT_SCHEMA = (
    "sic string, spider string, end_date date, last_index_price decimal(18,6), price_date string, "
    "most_recent_price decimal(18,6), price_frequency string, status string, specification string, "
    "priority int, response_id bigint, item_pos int"
)


def reconcile_report_stream(responses: DataFrame, clean_alerts: DataFrame, enriched: DataFrame,
                            checkpoint: str, output: str) -> StreamingQuery:
    """Keeps the discrepancy report current as answers stream in.

    State (versioned under ``output/state``) is each batch's current answer
    and that answer's items.  A micro-batch's accepted responses replace a
    batch's answer only when they are newer by ``requested_at`` then id;
    the report is re-emitted to ``output/report`` after every micro-batch.
    """

    def emit(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        checked = an.checked_responses(df).persist()
        prev_cur = read_latest(spark, f"{output}/current", CURRENT_SCHEMA, below=batch_id)
        prev_items = read_latest(spark, f"{output}/items", ITEM_SCHEMA, below=batch_id)
        new_cur = checked.where(F.col("accepted")).select("spider", "batch_key", "requested_at", "response_id")
        cur = prev_cur.unionByName(new_cur).groupBy("spider", "batch_key").agg(
            F.max(F.struct("requested_at", "response_id")).alias("_c")
        ).select("spider", "batch_key", "_c.requested_at", "_c.response_id")
        changed = cur.join(new_cur.select("response_id"), "response_id", "left_semi")
        kept_items = prev_items.join(changed.select("spider", "batch_key"), ["spider", "batch_key"], "left_anti")
        new_items = an.explode_items(checked.join(changed.select("response_id"), "response_id", "left_semi"))
        items = kept_items.unionByName(new_items)
        write_version(cur, f"{output}/current", batch_id)
        write_version(items, f"{output}/items", batch_id)
        stored = read_latest(spark, f"{output}/items", ITEM_SCHEMA)
        write_version(rc.reconcile(clean_alerts, stored, enriched), f"{output}/report", batch_id)
        checked.unpersist()

    return (
        responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
        .trigger(availableNow=True).start()
    )


# ---- reference SQL (DuckDB) of the final results, used by the tests -------------------------

def _sql():
    from pricewatch.operators.answers import VALIDATE_MODEL_ITEMS_SQL, VALIDATE_MODEL_ITEMS_BODY_SQL
    from pricewatch.operators.reconcile import RECONCILE_REPORT_SQL
    from pricewatch.operators.snapshots import LATEST_SNAPSHOT_SQL
    return VALIDATE_MODEL_ITEMS_SQL, VALIDATE_MODEL_ITEMS_BODY_SQL, RECONCILE_REPORT_SQL, LATEST_SNAPSHOT_SQL


_VALIDATE, _ITEMS_BODY, _RECONCILE, _LATEST_SNAPSHOT = _sql()

STREAM_LATEST_SNAPSHOTS_SQL = _LATEST_SNAPSHOT
STREAM_VALIDATED_ITEMS_SQL = _VALIDATE
STREAM_RECONCILE_REPORT_SQL = _RECONCILE
STREAM_LATEST_ANSWERS_SQL = f"""
WITH {_ITEMS_BODY}
SELECT sic,
       arg_max_null(response_id, (requested_at, response_id, item_pos)) AS response_id,
       max(requested_at) AS requested_at,
       arg_max_null(price, (requested_at, response_id, item_pos)) AS price,
       arg_max_null(price_date, (requested_at, response_id, item_pos)) AS price_date,
       arg_max_null(price_date_raw, (requested_at, response_id, item_pos)) AS price_date_raw
FROM items GROUP BY sic
"""
