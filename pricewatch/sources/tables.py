"""Reading the audit's input tables.

All inputs are Parquet tables in one folder, one file or directory per table.
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the scans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "alerts",
    "series_catalog",
    "scrape_matchings",
    "snapshots",
    "mail_archive",
    "downloads",
    "model_responses",
    "source_profiles",
    "guide_categories",
    "category_assignments",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``name.parquet`` or ``name/``)."""
    path = os.path.join(root, f"{name}.parquet")
    if os.path.exists(path) or "://" in root:
        return path
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).alerts`` reads ``alerts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
