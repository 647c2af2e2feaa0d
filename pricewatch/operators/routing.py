"""Routing series to source recipes and grouping them into document batches.

Per-source behaviour is data: one ``source_profiles`` row says how a source
is reached (web or mail), how its series share documents (``batch_by``) and
how its documents are reduced (``content_mode``).  The profile table is fixed
and tiny, so it is broadcast; everything else joins on keys and shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.session import broadcast_small

PROFILE_COLUMNS = ("channel", "batch_by", "url_template", "content_mode")


def latest_category(assignments: DataFrame) -> DataFrame:
    """Per series, its newest category label (greatest ``assigned_at``, ties
    by greatest category) and who assigned it."""
    order = F.struct("assigned_at", "category")
    return assignments.groupBy("sic").agg(
        F.max_by(F.struct("category", "assigned_by"), order).alias("_label")
    ).select("sic", "_label.category", "_label.assigned_by")


def drop_bundles(enriched: DataFrame) -> DataFrame:
    """Series whose catalog text mentions ``"Bundle "`` are not collected;
    a null specification is kept."""
    return enriched.where(~F.coalesce(F.col("specification").contains("Bundle "), F.lit(False)))


def clean_provider_code(c) -> F.Column:
    return F.replace(F.col(c) if isinstance(c, str) else c, F.lit("Comcode: "), F.lit(""))


def url_kind(c) -> F.Column:
    """``file`` for URLs naming a PDF or text export, ``page`` otherwise."""
    u = F.col(c) if isinstance(c, str) else c
    return F.when(u.isNull(), F.lit(None)).when(
        u.contains(".pdf") | u.contains(".txt"), F.lit("file")
    ).otherwise(F.lit("page"))


WORK_LIST_COLUMNS = (
    "sic", "spider", "routed", "channel", "content_mode", "specification", "price_update_url",
    "index_provider_code", "batch_key", "document_url", "url_kind",
)


def build_work_list(enriched: DataFrame, profiles: DataFrame, assignments: DataFrame,
                    keep_batch_by: bool = False) -> DataFrame:
    """One row per (sic, spider) of non-bundle enriched series, routed to its
    source's profile and keyed by the document batch that serves it.

    The specification used from here on is the publisher's wording
    (``scrape_id``), so matching reads the publisher's own names.
    ``batch_key`` follows the profile's ``batch_by``: the series URL, the
    source, the latest category label, the cleaned provider code, or none
    for file-name batches (assigned later from the mail).
    """
    specs = drop_bundles(enriched).select(
        "sic", "spider",
        F.col("scrape_id").alias("specification"),
        "price_update_url",
        clean_provider_code("index_provider_code").alias("index_provider_code"),
    ).distinct()
    prof = broadcast_small(profiles.select("spider", *PROFILE_COLUMNS).withColumn("routed", F.lit(True)))
    labels = latest_category(assignments).select("sic", F.col("category").alias("_category"))
    w = specs.join(prof, "spider", "left").join(labels, "sic", "left")
    by = F.col("batch_by")
    batch_key = (
        F.when(by == "url", F.col("price_update_url"))
        .when(by == "source", F.col("spider"))
        .when(by == "category", F.col("_category"))
        .when(by == "provider_code", F.col("index_provider_code"))
    )
    w = w.withColumn("routed", F.coalesce("routed", F.lit(False))).withColumn("batch_key", batch_key)
    document_url = F.when(
        F.col("url_template").isNotNull() & F.col("batch_key").isNotNull(),
        F.replace(F.col("url_template"), F.lit("{key}"), F.col("batch_key")),
    ).otherwise(F.col("price_update_url"))
    w = w.withColumn("document_url", document_url).withColumn("url_kind", url_kind("price_update_url"))
    cols = list(WORK_LIST_COLUMNS) + (["batch_by"] if keep_batch_by else [])
    return w.select(*cols)


def batch_members(work_list: DataFrame) -> DataFrame:
    """Routed series that have a batch: the long form of the batches, one row
    per (spider, batch_key, sic).  Downstream counts use this form so no
    batch is ever gathered into one row."""
    return work_list.where(F.col("routed") & F.col("batch_key").isNotNull())


def batch_specs(work_list: DataFrame) -> DataFrame:
    """One row per (spider, batch_key) with its sorted (sic, specification)
    pairs, their count, and the document URL when every member agrees on it.

    The pairs are gathered into one array per batch because that is the
    request a model or reader receives; counting steps use
    :func:`batch_members` instead.
    """
    m = batch_members(work_list)
    u = F.col("document_url")
    pair = F.struct("sic", F.col("specification").isNull().alias("_nulls_last"), "specification")
    g = m.groupBy("spider", "batch_key").agg(
        F.max("channel").alias("channel"),
        F.max("content_mode").alias("content_mode"),
        F.count(F.lit(1)).cast("int").alias("n_specs"),
        F.sort_array(F.collect_list(pair)).alias("_pairs"),
        F.when((F.count(u) == F.count(F.lit(1))) & (F.min(u) == F.max(u)), F.min(u)).alias("document_url"),
    )
    specs = F.transform("_pairs", lambda p: F.struct(p["sic"].alias("sic"), p["specification"].alias("specification")))
    return g.select("spider", "batch_key", "channel", "content_mode", "n_specs",
                    specs.alias("specs"), "document_url")


def batch_sizes(work_list: DataFrame) -> DataFrame:
    """(spider, batch_key, channel, content_mode, n_specs) per batch without
    gathering the members."""
    return batch_members(work_list).groupBy("spider", "batch_key").agg(
        F.max("channel").alias("channel"),
        F.max("content_mode").alias("content_mode"),
        F.count(F.lit(1)).cast("int").alias("n_specs"),
    )


def attach_category_labels(work_list: DataFrame, assignments: DataFrame) -> DataFrame:
    """Series of category-batched sources with their latest stored label
    (null when unlabelled)."""
    cat = work_list.where(F.col("batch_by") == "category").select("sic", "spider")
    return cat.join(latest_category(assignments), "sic", "left").select(
        "sic", "spider", "category", "assigned_by"
    )


def label_coverage(work_list: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per category-batched source: requested series, labelled ones, missing."""
    cat = work_list.where(F.col("batch_by") == "category").select("spider", "sic").distinct()
    labelled = assignments.select("sic").distinct().withColumn("_has", F.lit(1))
    j = cat.join(labelled, "sic", "left")
    return j.groupBy("spider").agg(
        F.count(F.lit(1)).alias("n_specs"),
        F.count("_has").alias("n_labelled"),
    ).withColumn("n_missing", F.col("n_specs") - F.col("n_labelled"))


# ---- reference SQL (DuckDB), used by the tests to check the jobs above ------------------

def _enrich_sql() -> str:
    from pricewatch.operators.alerts import ENRICH_ALERTS_SQL
    return ENRICH_ALERTS_SQL


LATEST_CATEGORY_SQL = """
SELECT sic, arg_max(category, (assigned_at, category)) AS category,
       arg_max(assigned_by, (assigned_at, category)) AS assigned_by
FROM category_assignments GROUP BY sic
"""

WORK_LIST_BODY_SQL = f"""
enriched AS ({_enrich_sql()}),
specs AS (
  SELECT DISTINCT sic, spider, scrape_id AS specification, price_update_url,
         replace(index_provider_code, 'Comcode: ', '') AS index_provider_code
  FROM enriched WHERE coalesce(strpos(specification, 'Bundle ') = 0, true)
),
labels AS ({LATEST_CATEGORY_SQL}),
routed AS (
  SELECT s.*, p.spider IS NOT NULL AS routed, p.channel, p.content_mode, p.batch_by, p.url_template,
         CASE p.batch_by WHEN 'url' THEN s.price_update_url WHEN 'source' THEN s.spider
              WHEN 'category' THEN l.category WHEN 'provider_code' THEN s.index_provider_code END AS batch_key
  FROM specs s LEFT JOIN source_profiles p ON s.spider = p.spider LEFT JOIN labels l ON s.sic = l.sic
),
work_list AS (
  SELECT sic, spider, routed, channel, content_mode, specification, price_update_url, index_provider_code,
         batch_key,
         CASE WHEN url_template IS NOT NULL AND batch_key IS NOT NULL
              THEN replace(url_template, '{{key}}', batch_key) ELSE price_update_url END AS document_url,
         CASE WHEN price_update_url IS NULL THEN NULL
              WHEN strpos(price_update_url, '.pdf') > 0 OR strpos(price_update_url, '.txt') > 0 THEN 'file'
              ELSE 'page' END AS url_kind,
         batch_by
  FROM routed
)
"""

BUILD_WORK_LIST_SQL = f"""
WITH {WORK_LIST_BODY_SQL}
SELECT sic, spider, routed, channel, content_mode, specification, price_update_url, index_provider_code,
       batch_key, document_url, url_kind
FROM work_list
"""

BATCHES_BODY_SQL = f"""{WORK_LIST_BODY_SQL},
batches AS (
  SELECT spider, batch_key, max(channel) AS channel, max(content_mode) AS content_mode,
         CAST(count(*) AS INTEGER) AS n_specs,
         list({{'sic': sic, 'specification': specification}}
              ORDER BY sic ASC NULLS LAST, specification ASC NULLS LAST) AS specs,
         CASE WHEN count(document_url) = count(*) AND min(document_url) = max(document_url)
              THEN min(document_url) END AS document_url
  FROM work_list WHERE routed AND batch_key IS NOT NULL
  GROUP BY spider, batch_key
)
"""

BATCH_SPECS_SQL = f"""
WITH {BATCHES_BODY_SQL}
SELECT * FROM batches
"""

ATTACH_CATEGORY_LABELS_SQL = f"""
WITH {WORK_LIST_BODY_SQL}
SELECT w.sic, w.spider, l.category, l.assigned_by
FROM work_list w LEFT JOIN labels l ON w.sic = l.sic
WHERE w.batch_by = 'category'
"""

LABEL_COVERAGE_SQL = f"""
WITH {WORK_LIST_BODY_SQL}
SELECT spider, count(DISTINCT sic) AS n_specs,
       count(DISTINCT sic) FILTER (WHERE sic IN (SELECT sic FROM category_assignments)) AS n_labelled,
       count(DISTINCT sic) - count(DISTINCT sic) FILTER (WHERE sic IN (SELECT sic FROM category_assignments))
         AS n_missing
FROM work_list WHERE batch_by = 'category'
GROUP BY spider
"""
