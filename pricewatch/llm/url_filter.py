"""Allowing or blocking URLs by rules, and by a model where no rule fits.

The model is a set of gradient-boosted trees over lexical features: lengths,
depth, digits, entropy, parameters, and how often labelled URLs with the same
host suffix are blocked.  What a labelled URL learns from is counted over the
others only, in folds, so the trees don't see its label in its own features.
URLs that rules decide, or any others with a label,
train it; it never sees a page.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.session import broadcast_small

# (host, start of path, verdict); a host stands for its subdomains too.
Rule = tuple[str, str, str]

# Parts of the labelled URLs; the suffixes of one are counted over the others.
FOLDS = 5

# Labelled URLs that the trees learn from.
TRAINING_URLS = 20_000

FEATURES = ["n_chars", "host_chars", "path_chars", "n_labels", "depth", "digit_ratio", "entropy", "n_params",
            "has_fragment", "secure", "n_hyphens", "suffix_blocked", "suffix_seen", "site_blocked", "site_seen"]


def parts(url: str) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, pattern, 2)


def fitting_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``: a struct of
    ``rule`` and ``verdict``, or null.  Meant for short lists of rules."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _features(urls: DataFrame) -> DataFrame:
    """``urls`` with the features of ``url`` alone, and its host suffixes."""
    text, n = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    chars, labels = F.array_remove(F.split(text, ""), ""), F.split("host", "\\.")

    def count(pattern: str) -> Column:
        return (F.size(F.split(text, pattern)) - 1).cast("double")

    urls = urls.withColumn("chars", chars)
    shares = F.transform(F.array_distinct("chars"), lambda c: F.size(F.filter("chars", lambda x: x == c)) / n)
    return urls.withColumns({
        "n_chars": F.length(text).cast("double"), "host_chars": F.length("host").cast("double"),
        "path_chars": F.length("path").cast("double"), "n_labels": F.size(labels).cast("double"),
        "depth": (F.size(F.split("path", "/")) - 1).cast("double"), "digit_ratio": count("[0-9]") / n,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p)),
        "n_params": count("[?&][^=&#]+="), "has_fragment": F.contains(text, F.lit("#")).cast("double"),
        "secure": text.startswith("https://").cast("double"), "n_hyphens": count("-"),
        "suffix": F.element_at(labels, -1), "site": F.array_join(F.slice(F.concat(F.array(F.lit("")), labels), -2, 2), "."),
    }).drop("chars")


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None,
               training_urls: int = TRAINING_URLS) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decided, ``verdict``
    and ``blocked_chance``; input columns so named are replaced.

    ``labelled`` (``url``, ``blocked`` 1 or 0) trains the model; by default
    the URLs that rules decide do.  At most some ``training_urls`` of them,
    chosen by a hash, fit the trees; suffixes are counted over all.  Where no
    rule fits and labels have one class only, that is the verdict; without
    labels URLs are allowed.  A null URL has an empty host and path.
    """
    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "blocked_chance")]
    host, path = parts("url")
    urls = pages.select(F.struct(*keep).alias("page"), "url").withColumns({"host": host, "path": path})
    urls = urls.withColumn("fits", fitting_rule(rules))
    if labelled is None:
        labelled = urls.where("fits is not null").select("url", "host", "path", (F.col("fits.verdict") == "block").cast("double").alias("label"))
    else:
        labelled = labelled.where("blocked in (0, 1)").select("url", F.col("blocked").cast("double").alias("label")).withColumns({"host": host, "path": path})
    labelled = _features(labelled)
    totals = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    rate = totals[1] / totals[0] if totals[0] else 0.0

    fold = F.pmod(F.xxhash64("url", F.lit("fold")), F.lit(FOLDS))

    def with_statistics(rows: DataFrame, own_fold: bool) -> DataFrame:
        """``rows`` with what is known of their suffixes; labelled rows don't
        count those of their own fold."""
        for name in ("suffix", "site"):
            seen = labelled.groupBy(name, fold.alias("fold")).agg(F.sum("label").alias("blocked"), F.count("*").alias("seen"))
            totals = seen.groupBy(name).agg(F.sum("blocked").alias("blocked"), F.sum("seen").alias("seen"))
            rows = rows.join(broadcast_small(totals), name, "left")
            blocked, known = F.coalesce("blocked", F.lit(0.0)), F.coalesce("seen", F.lit(0))
            if own_fold:
                own = seen.select(name, "fold", F.col("blocked").alias("own_blocked"), F.col("seen").alias("own_seen"))
                rows = rows.withColumn("fold", fold).join(broadcast_small(own), [name, "fold"], "left")
                blocked, known = blocked - F.coalesce("own_blocked", F.lit(0.0)), known - F.coalesce("own_seen", F.lit(0))
            rows = rows.withColumns({f"{name}_blocked": (blocked + 2 * rate) / (known + 2), f"{name}_seen": F.log1p(known.cast("double"))}).drop(
                "blocked", "seen", "fold", "own_blocked", "own_seen")
        return rows

    if 0 < rate < 1:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        place = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) / (1 << 20)
        sample = with_statistics(labelled.where(place < training_urls / totals[0]), own_fold=True)
        model = GBTClassifier(maxIter=10, maxDepth=4, seed=1, featuresCol="features", labelCol="label").fit(
            assembler.transform(sample).select("features", "label"))
        judged = model.transform(assembler.transform(with_statistics(_features(urls), own_fold=False)))
        chance = vector_to_array("probability")[1]
    else:
        judged, chance = urls, F.lit(rate)
    judged = judged.withColumn("blocked_chance", chance)
    by_model = F.when(F.col("blocked_chance") >= 0.5, "block").otherwise("allow")
    return judged.select(*[F.col("page")[c].alias(c) for c in keep], "host", "path", F.col("fits.rule").alias("rule"),
                         F.coalesce("fits.verdict", by_model).alias("verdict"), "blocked_chance")
