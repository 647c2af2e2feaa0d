"""The corpus operators over a folder of tables, one job each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm import (collocations, decontamination, language, line_dedup, mixing, packing, quality_rules, similarity, toxicity,
                            url_filter, web_archive)
from pricewatch.sources.tables import read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.Mix(read_table(spark, tables_dir, "documents")).taken()


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each text and whether the quality rules keep it."""
    docs = quality_rules.judged(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep_text=False)
    counts = [f"measures.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return docs.select("doc_id", *counts, "base_failed", "kept", "quality")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of each document: three-word shingles of
    which 90 % are shared."""
    found = similarity.near_duplicates(read_table(spark, tables_dir, "documents"), n=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~_held_out(5, 0))
    scored = toxicity.score_toxicity(docs, labels)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that stand in an earlier one."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives, as read back from them."""
    records = web_archive.read_archives(web_archive.write_archives(read_table(spark, tables_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, edited or not."""
    found = decontamination.benchmark_copies(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a third of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify_language(docs.select("doc_id", "text"), docs.where(~_held_out(3, 1)))
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_sequences(read_table(spark, tables_dir, "documents"), tokenizer, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
