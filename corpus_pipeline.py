"""From raw documents to a training mix.

Each stage takes the documents that the stage before kept, written as Parquet
and read again, so a lost executor costs no earlier stage.  All but the last
return the columns of ``documents``.  ``run`` can keep the stages' documents
in a folder and go on from there after a stop.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.decontamination import without_benchmark_copies
from pricewatch.llm.line_dedup import remove_repeated_lines
from pricewatch.llm.mixing import Mix
from pricewatch.llm.quality_rules import good_documents
from pricewatch.llm.similarity import one_per_group
from pricewatch.session import drop_stage_tables, materialize, stage_tables
from pricewatch.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

def stage(function: Stage) -> Stage:
    """Deletes the tables that a stage wrote on its way, except those that its
    result reads."""
    @wraps(function)
    def tidy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        with stage_tables() as written:
            result = function(spark, docs, tables_dir)
        drop_stage_tables(spark, written, result)
        return result
    return tidy


@stage
def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return good_documents(docs)


@stage
def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is
    left go."""
    cut = remove_repeated_lines(docs).where("words_removed = 0 or text rlike '[^ \\\\t-\\\\r]'")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("words_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


@stage
def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return one_per_group(docs, n=5, percent=80)


@stage
def benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return without_benchmark_copies(docs, read_table(spark, tables_dir, "benchmark"))


@stage
def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blocks of text, mixed from all sources by weight, in shards."""
    return Mix(docs).blocks()


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_copies),
    ("source mix", source_mix),
]


def _finished(spark: SparkSession, folder: str) -> str | None:
    """A table in ``folder`` that was written to its end."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return min((f.getPath().getParent().toString() for f in found or []), default=None)


def run(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """All stages over the table ``documents``.

    ``work_dir``, a shared folder for this run alone, keeps what each stage
    returned; a later call with the same folder skips the stages that have
    finished.  Without it, a stage's documents are deleted once the next
    stage has written its own.
    """
    docs = read_table(spark, tables_dir, "documents")
    with stage_tables() as written:
        for number, (name, function) in enumerate(STAGES, 1):
            if work_dir is None:
                docs = materialize(function(spark, docs, tables_dir))
            else:
                folder = f"{work_dir.rstrip('/')}/{number}-{name.replace(' ', '-')}"
                path = _finished(spark, folder)
                if path is None:
                    path = f"{folder}/{uuid.uuid4().hex}"
                    function(spark, docs, tables_dir).write.parquet(path)
                docs = spark.read.parquet(path)
            written[:] = drop_stage_tables(spark, written, docs)
    return docs
