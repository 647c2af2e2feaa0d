"""Alert intake: cleaning, catalog enrichment and checkability.

An *alert* asks for one stored price series (``sic``) of one source
(``spider``) to be audited.  Alerts arrive padded, mixed-case and repeated;
``clean_alerts`` makes them typed and distinct, ``enrich_alerts`` attaches
catalog facts and the publisher's latest wording of the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.text import clean_text, parse_alert_date, to_price
from pricewatch.session import broadcast_small

ALERT_COLUMNS = ("sic", "spider", "end_date", "price_frequency")


def first_columns(df: DataFrame, n: int = 4) -> DataFrame:
    """Keep the first ``n`` columns by position, with names stripped of
    surrounding spaces and commas (as headed CSV files deliver them)."""
    names = [c.strip(" ,") for c in df.columns[:n]]
    return df.select(*[F.col(f"`{c}`").alias(name) for c, name in zip(df.columns[:n], names)])


def clean_alerts(alerts: DataFrame) -> DataFrame:
    """Trimmed, typed, distinct alert rows.

    Values lose surrounding Unicode white space (empty becomes null), the
    source is lower-cased, ``end_date`` is parsed from ``yyyy-MM-dd`` (a
    trailing time ignored) or ``M/d/yyyy`` and the raw text is kept as
    ``end_date_raw``.  Bad values never drop a row.
    """
    a = first_columns(alerts, 4).toDF(*ALERT_COLUMNS)
    end_raw = clean_text("end_date")
    return a.select(
        clean_text("sic").alias("sic"),
        F.lower(clean_text("spider")).alias("spider"),
        parse_alert_date(end_raw).alias("end_date"),
        end_raw.alias("end_date_raw"),
        clean_text("price_frequency").alias("price_frequency"),
    ).distinct()


def catalog_facts(catalog: DataFrame) -> DataFrame:
    """One row per series with the catalog columns the audit uses.

    ``specification`` joins the catalog wording and delivery point with
    ``", "`` (null when either is null); the stored price becomes
    ``decimal(18,6)`` so comparisons are exact; the stored end date keeps
    only its date part.
    """
    return catalog.select(
        F.col("index_code").alias("sic"),
        F.concat(F.col("specification"), F.lit(", "), F.col("delivery_point")).alias("specification"),
        "delivery_point",
        "price_update_url",
        to_price(F.col("last_index_price")).alias("last_index_price"),
        F.substring_index(F.col("index_price_end_date"), "T", 1).alias("index_price_end_date"),
        "index_calculation",
        "index_provider_code",
        F.col("index_provider_id.name").alias("provider_name"),
    )


def latest_wording(matchings: DataFrame) -> DataFrame:
    """Per series, the publisher's wording from its newest matching.

    The newest matching has the greatest ``chain_index``; a null index counts
    as newest, ties go to the greatest description, and matchings without a
    description are skipped.  The wording is the description's text after its
    first tab, later tabs becoming ``-``; without a tab it is null.
    """
    m = matchings.select(
        F.col("index_details_id.index_code").alias("sic"),
        F.col("chain_index"),
        F.col("scrape_details_id.description").alias("description"),
    ).where(F.col("description").isNotNull() & F.col("sic").isNotNull())
    order = F.struct(F.col("chain_index").isNull(), F.col("chain_index"), F.col("description"))
    latest = m.groupBy("sic").agg(F.max_by("description", order).alias("description"))
    after_tab = F.get(F.split(F.col("description"), "\t", 2), 1)
    return latest.select("sic", F.replace(after_tab, F.lit("\t"), F.lit("-")).alias("scrape_id"))


ENRICHED_COLUMNS = (
    "sic", "spider", "end_date", "end_date_raw", "price_frequency", "specification",
    "delivery_point", "price_update_url", "last_index_price", "index_price_end_date",
    "index_calculation", "index_provider_code", "provider_name", "scrape_id",
)


def enrich_alerts(clean: DataFrame, catalog: DataFrame, matchings: DataFrame) -> DataFrame:
    """Cleaned alerts that exist in the catalog, with catalog facts and the
    publisher's latest wording (``scrape_id``).  Alerts without a catalog row
    are dropped (inner join); series without wording keep a null one."""
    joined = clean.join(catalog_facts(catalog), "sic", "inner")
    return joined.join(latest_wording(matchings), "sic", "left").select(*ENRICHED_COLUMNS)


def alerted_facts(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog facts of the alerted series only (what the report compares
    against), without the matching history."""
    return catalog_facts(catalog).join(clean.select("sic").distinct(), "sic", "left_semi")


def unrouted_alerts(clean: DataFrame, catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Alerts the audit cannot check, each with its first failing reason:
    no source, a source without a profile, or a series missing from the
    catalog.  Profiles are a small configuration table, broadcast after a size check."""
    known = broadcast_small(profiles.select("spider").distinct().withColumn("_known", F.lit(True)))
    listed = catalog.select(F.col("index_code").alias("sic")).distinct().withColumn("_listed", F.lit(True))
    a = clean.join(known, "spider", "left").join(listed, "sic", "left")
    reason = (
        F.when(F.col("spider").isNull(), "no source")
        .when(F.col("_known").isNull(), "unknown source")
        .when(F.col("_listed").isNull(), "not in catalog")
    )
    return (
        a.select("sic", "spider", "end_date_raw", "price_frequency", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# ---- reference SQL (DuckDB), used by the tests to check the jobs above ------------------

# Strip Unicode white space from both ends of {x}; empty becomes null.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_clean(x: str) -> str:
    return f"nullif(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def sql_alert_date(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?$') "
        f"THEN try_cast(substr({x}, 1, 10) AS DATE) "
        f"WHEN regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
        f"THEN try_cast(try_strptime({x}, '%m/%d/%Y') AS DATE) END"
    )


CLEAN_ALERTS_SQL = f"""
SELECT DISTINCT sic, spider, {sql_alert_date('end_date_raw')} AS end_date, end_date_raw, price_frequency
FROM (
  SELECT {sql_clean('sic')} AS sic, lower({sql_clean('spider')}) AS spider,
         {sql_clean('end_date')} AS end_date_raw, {sql_clean('price_frequency')} AS price_frequency
  FROM alerts
)
"""

LATEST_WORDING_SQL = """
SELECT sic,
       CASE WHEN strpos(description, chr(9)) > 0
            THEN replace(substr(description, strpos(description, chr(9)) + 1), chr(9), '-') END AS scrape_id
FROM (
  SELECT index_details_id.index_code AS sic,
         arg_max(scrape_details_id.description,
                 (chain_index IS NULL, chain_index, scrape_details_id.description)) AS description
  FROM scrape_matchings
  WHERE scrape_details_id.description IS NOT NULL AND index_details_id.index_code IS NOT NULL
  GROUP BY 1
)
"""

CATALOG_FACTS_SQL = """
SELECT index_code AS sic,
       specification || ', ' || delivery_point AS specification,
       delivery_point, price_update_url,
       CASE WHEN isnan(last_index_price) OR isinf(last_index_price) THEN NULL
            ELSE round(CAST(CAST(last_index_price AS VARCHAR) AS DECIMAL(38,24)), 6)::DECIMAL(18,6) END
         AS last_index_price,
       split_part(index_price_end_date, 'T', 1) AS index_price_end_date,
       index_calculation, index_provider_code, index_provider_id.name AS provider_name
FROM series_catalog
"""

ENRICH_ALERTS_SQL = f"""
WITH clean AS ({CLEAN_ALERTS_SQL}),
facts AS ({CATALOG_FACTS_SQL}),
wording AS ({LATEST_WORDING_SQL})
SELECT c.sic, c.spider, c.end_date, c.end_date_raw, c.price_frequency, f.specification,
       f.delivery_point, f.price_update_url, f.last_index_price, f.index_price_end_date,
       f.index_calculation, f.index_provider_code, f.provider_name, w.scrape_id
FROM clean c JOIN facts f ON c.sic = f.sic LEFT JOIN wording w ON c.sic = w.sic
"""

UNROUTED_ALERTS_SQL = f"""
WITH clean AS ({CLEAN_ALERTS_SQL})
SELECT * FROM (
  SELECT sic, spider, end_date_raw, price_frequency,
         CASE WHEN spider IS NULL THEN 'no source'
              WHEN spider NOT IN (SELECT spider FROM source_profiles) THEN 'unknown source'
              WHEN sic IS NULL OR sic NOT IN (SELECT index_code FROM series_catalog) THEN 'not in catalog'
         END AS reason
  FROM clean
) WHERE reason IS NOT NULL
"""
