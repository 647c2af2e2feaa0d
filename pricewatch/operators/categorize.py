"""Assigning guide categories to the series of category-batched sources.

A price guide groups its pages by category, so each series must be given
one of the guide's categories before its page can be fetched.  Categories
are learned from past labels with a multinomial Naive Bayes model over the
words of the series' specification, trained and applied with aggregations
and equi-joins (no cross join, nothing collected).  The guide's own rules
stand on top of the model:

* organic or non-GMO series go to the organic category;
* used cooking oil and distillers corn oil count as animal fats;
* a place outside the USA selects the international variant of the
  category where the guide has one.

The model predicts the *base* category (international variants folded into
their base, organic labels left out since they say nothing of the product);
the place rule then picks the variant.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.operators.routing import latest_category

# Regions, ports and short names outside the USA that price guides quote,
# besides the names of countries.
FOREIGN_PLACES = ("africa", "antwerp", "asia", "black sea", "eu", "europe", "hamburg", "rotterdam", "south america", "uk")
# Countries whose names also mean a place in the USA, a product or the USA itself.
AMBIGUOUS_COUNTRIES = ("american samoa", "georgia", "guam", "guinea", "jersey", "puerto rico", "turkey", "united states")
# Products the guide files under animal fats whatever their wording says.
ANIMAL_FAT_PRODUCTS = ("used cooking oil", "distillers corn oil")
ORGANIC_PATTERN = r"\borganic\b|\bnon[- ]?gmo\b"


def words(c) -> F.Column:
    """Distinct lower-case alphabetic words of a text."""
    return F.array_distinct(F.filter(F.split(F.lower(c), r"[^a-z]+"), lambda w: F.length(w) > 1))


def foreign_place(spark: SparkSession) -> str:
    """A pattern for places outside the USA in lower-case text, with the
    countries that Java knows."""
    locale = spark._jvm.java.util.Locale
    countries = {locale("", code).getDisplayCountry(locale.ENGLISH).lower() for code in locale.getISOCountries()}
    names = sorted({c for c in countries if not c.startswith("u.s.")} - set(AMBIGUOUS_COUNTRIES) | set(FOREIGN_PLACES))
    return r"(?<!\bnew )\b(" + "|".join(re.escape(name) for name in names) + r")(?!\w)"


def catalog_wordings(catalog: DataFrame) -> DataFrame:
    """(sic, text) of every series of the catalog."""
    return catalog.select(F.col("index_code").alias("sic"), F.col("specification").alias("text"))


def guide_structure(categories: DataFrame) -> DataFrame:
    """Per category: its base category (itself unless international) and
    flags for the organic and animal-fat categories, from the titles."""
    intl = categories.where(F.col("international")).select(
        "category", F.regexp_replace(F.lower("title"), r",?\s*international$", "").alias("_prefix"))
    local = categories.where(~F.col("international")).select(
        F.col("category").alias("base"), F.lower("title").alias("_t"))
    bases = intl.join(local, F.col("_t").startswith(F.col("_prefix"))).groupBy("category").agg(
        F.min("base").alias("base"))
    return categories.join(bases, "category", "left").select(
        "category", F.coalesce("base", "category").alias("base"), "international",
        F.lower("title").contains("organic").alias("is_organic"),
        F.lower("title").startswith("animal fats").alias("is_animal_fats"), "title",
    )


def categorize(series: DataFrame, assignments: DataFrame, categories: DataFrame,
               smoothing: float = 1.0, wordings: DataFrame | None = None) -> DataFrame:
    """One category per series (``sic, text``), learned from the latest
    labels in ``assignments`` and the guide's own titles.  ``wordings`` (also
    ``sic, text``) adds labelled series that aren't in ``series``.  Returns
    ``sic, category, labelled``."""
    guide = guide_structure(categories)
    labels = latest_category(assignments).select("sic", "category")
    s = series.select("sic", "text").withColumn("_w", words(F.coalesce("text", F.lit(""))))
    organic = F.coalesce(F.lower("text").rlike(ORGANIC_PATTERN), F.lit(False))
    animal = F.lit(False)
    for product in ANIMAL_FAT_PRODUCTS:
        animal = animal | F.coalesce(F.lower("text").contains(product), F.lit(False))
    foreign = F.coalesce(F.lower("text").rlike(foreign_place(series.sparkSession)), F.lit(False))
    s = s.withColumn("_organic", organic).withColumn("_animal", animal).withColumn("_foreign", foreign)

    # Training rows: labelled series with a product category (organic labels say nothing of the product).
    known = s.select("sic", "_w")
    if wordings is not None:
        known = known.unionByName(wordings.join(s, "sic", "left_anti").select("sic", words(F.coalesce("text", F.lit(""))).alias("_w")))
    train = known.join(labels, "sic").join(guide.select("category", "base", "is_organic"), "category") \
        .where(~F.col("is_organic")).select("base", "_w").unionByName(
            guide.where(~F.col("is_organic") & ~F.col("international")).select("base", words("title").alias("_w")))
    tokens = train.select("base", F.explode("_w").alias("w"))
    n_class = train.groupBy("base").agg(F.count(F.lit(1)).alias("n_docs"))
    tok_class = tokens.groupBy("base").agg(F.count(F.lit(1)).alias("n_tok"))
    # Two scalars of the model: vocabulary size and number of training series.
    v = tokens.select("w").distinct().count()
    n_all = max(train.count(), 1)
    classes = n_class.join(tok_class, "base").select(
        "base",
        F.log(F.col("n_docs") / F.lit(n_all)).alias("prior"),
        (-F.log(F.col("n_tok") + F.lit(smoothing * v))).alias("unseen"),
        F.col("n_tok"),
    )
    word_logp = tokens.groupBy("base", "w").agg(F.count(F.lit(1)).alias("n")).join(classes, "base").select(
        "base", "w", (F.log(F.col("n") + F.lit(smoothing)) - F.log(F.col("n_tok") + F.lit(smoothing * v))
                      - F.col("unseen")).alias("gain"))

    sw = s.select("sic", F.size("_w").alias("_n"), F.explode("_w").alias("w"))
    scored = sw.join(word_logp, "w").groupBy("sic", "_n", "base").agg(F.sum("gain").alias("gain")) \
        .join(classes, "base").select(
            "sic", "base", (F.col("prior") + F.col("_n") * F.col("unseen") + F.col("gain")).alias("score"))
    best = scored.groupBy("sic").agg(F.max_by("base", F.struct("score", "base")).alias("predicted"))

    # Series without any known word fall back to the most common base; the
    # guide's organic and animal-fat categories come from its titles.
    common = n_class.agg(F.max_by("base", F.struct("n_docs", "base"))).first()[0]
    animal_base = guide.where(F.col("is_animal_fats") & ~F.col("international")).agg(F.min("category")).first()[0]
    organic_cat = guide.where(F.col("is_organic")).agg(F.min("category")).first()[0]

    p = s.join(best, "sic", "left").withColumn("animal_base", F.lit(animal_base)).withColumn(
        "organic_cat", F.lit(organic_cat))
    base = F.when(F.col("_animal"), F.col("animal_base")).otherwise(F.coalesce("predicted", F.lit(common)))
    p = p.withColumn("_base", base)
    variants = guide.where(F.col("international")).select(F.col("base").alias("_base"), F.col("category").alias("_intl"))
    p = p.join(variants, "_base", "left")
    category = (
        F.when(F.col("_organic"), F.col("organic_cat"))
        .when(F.col("_foreign") & F.col("_intl").isNotNull(), F.col("_intl"))
        .otherwise(F.col("_base"))
    )
    labelled = s.select("sic").join(labels.select("sic").withColumn("_l", F.lit(True)), "sic", "left")
    return p.select("sic", category.alias("category")).join(labelled, "sic").select(
        "sic", "category", F.coalesce("_l", F.lit(False)).alias("labelled"))


def category_series(work_list: DataFrame, enriched: DataFrame) -> DataFrame:
    """Distinct series of category-batched sources with their text: the
    publisher's wording, else the catalog's."""
    cat = work_list.where(F.col("batch_by") == "category").select("sic", "specification").distinct()
    catalog_text = enriched.groupBy("sic").agg(F.max("specification").alias("_catalog"))
    w = Window.partitionBy("sic").orderBy(F.col("specification").asc_nulls_last())
    one = cat.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    return one.join(catalog_text, "sic", "left").select(
        "sic", F.coalesce("specification", "_catalog").alias("text"))
