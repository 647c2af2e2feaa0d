"""Session helpers: making the package importable on executors and finding
the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from contextlib import contextmanager

from pyspark.sql import SparkSession


# Arrow batches for document rows: pages run to tens of kilobytes, so the
# default of 10,000 rows per batch would put hundreds of megabytes into one
# Python worker call.
DOCUMENT_BATCH_ROWS = 512


def prepare_python(spark: SparkSession) -> None:
    """Get a session ready for steps that run Python on executors.

    Such steps (``mapInPandas``) pickle functions by module name, so
    executors need the package: it is zipped once per session and added with
    ``addPyFile``, which distributes it to every executor.  Arrow batches are
    lowered to ``DOCUMENT_BATCH_ROWS`` rows when the session still has
    Spark's default.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000") == "10000":
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DOCUMENT_BATCH_ROWS))
    if getattr(spark.sparkContext, "_pricewatch_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="pricewatch-pkg-")
    archive = os.path.join(out_dir, "pricewatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.join("pricewatch", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.sparkContext._pricewatch_shipped = True


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming state and lineage cuts go under it.  On a cluster the setting
    must name a shared file system and is never invented here.  A local
    session without the setting (one machine, nothing to share) gets a fresh
    temporary folder, recorded in the session so later calls reuse it.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    d = tempfile.mkdtemp(prefix="pricewatch-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def materialize(df):
    """Compute ``df`` once, write it as a Parquet table under the shared
    checkpoint folder and continue from that table.

    Used at stage boundaries of long plans whose results several later steps
    reuse: the plan no longer grows with every reuse, the stage is computed
    once (a reliable RDD checkpoint would compute it twice), a lost executor
    never recomputes it, and later joins plan on the table's real size.
    Stage tables go to ``<checkpoint dir>/pricewatch-stages/<id>`` and stay
    there, since the returned DataFrame reads them lazily; a caller that knows
    when they are done with records them with ``stage_tables``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/pricewatch-stages/{uuid.uuid4().hex}"
    for tables in _recorded:
        tables.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


_recorded: list[list[str]] = []


@contextmanager
def stage_tables():
    """Lists the stage tables that are written inside the ``with`` block."""
    tables: list[str] = []
    _recorded.append(tables)
    try:
        yield tables
    finally:
        # By identity: lists of nested blocks may be equal.
        _recorded[:] = [t for t in _recorded if t is not tables]


def drop_stage_tables(spark: SparkSession, tables: list[str], unless_read_by=None) -> list[str]:
    """Delete ``tables``, a list from ``stage_tables``, except those that the
    DataFrame ``unless_read_by`` still reads; returns what is left."""
    in_use = unless_read_by.inputFiles() if unless_read_by is not None and tables else []
    left = [t for t in tables if any(t.rpartition("/")[2] in f for f in in_use)]
    for table in tables:
        if table not in left:
            path = spark._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return left


def spread(df, *keys):
    """Spread rows over enough tasks for CPU-heavy Python parsing.

    Parsing runs at about a megabyte per second per core, far slower than a
    shuffle moves bytes, so document rows are hash-partitioned by their key
    before any Python step.  The task count is ``pricewatch.document.partitions``
    when set (size it to roughly the raw document bytes / 64 MB on a
    cluster), else four tasks per core and no fewer than
    ``spark.sql.shuffle.partitions``.  Hashing on the document key also puts
    re-delivered copies of a document in the same task, where they are
    skipped before parsing.
    """
    spark = df.sparkSession
    n = spark.conf.get("pricewatch.document.partitions", None)
    if n is None:
        n = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(int(n), *keys)


# Largest number of rows broadcast on a counted check.
BROADCAST_ROWS = 10_000


def broadcast_small(df, max_rows: int = BROADCAST_ROWS):
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows.

    Used for configuration tables (source profiles, element targets) that
    are small by nature: the rows are counted first, and a larger table
    is left to an ordinary shuffle join (AQE still broadcasts it at run
    time if its real size turns out small).
    """
    from pyspark.sql import functions as F
    return F.broadcast(df) if df.count() <= max_rows else df
