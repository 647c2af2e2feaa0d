"""Filtering documents by weak supervision.

Simple rules vote on each text: good, poor, or no opinion.  No rule decides
alone.  Expectation-maximisation over the counts of vote patterns estimates
how often each rule votes each way on good and on poor texts, without any
labels, and each text gets the probability that it is good.

Everything runs on DataFrame functions.  The estimation sees the table of
vote patterns only, which has at most ``3 ** number of rules`` rows, whatever
the size of the corpus.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.session import materialize

SPACE = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"
PLAIN_WORD = "^[(\"']?[\\p{L}'-]+[.,;:!?)\"']*$"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_full_lines",
            "n_capitals", "n_letters", "n_plain_words", "n_distinct_words"]

# Each rule: a measure, where it is poor and where it is good; in between, and
# where the measure is null, the rule abstains.
RULES = {
    "symbols": ("n_symbols / n_words", "> 0.3", "< 0.05"),
    "repeated_lines": ("n_dup_lines / n_lines", "> 0.3", "<= 0.1"),
    "repeated_words": ("n_repeat_words / n_words", "> 0.3", "< 0.15"),
    "plain_words": ("n_plain_words / n_words", "< 0.6", "> 0.8"),
    "letters": ("n_letters / word_chars", "< 0.75", "> 0.85"),
    "word_length": ("word_chars / n_words", "not between 2.5 and 12", "between 3.5 and 9"),
    "capitals": ("n_capitals / word_chars", "> 0.3", "< 0.12"),
    "variety": ("n_distinct_words / sqrt(n_words)", "< 3", "> 6"),
    "line_ends": ("n_full_lines / n_lines", "< 0.1", "> 0.6"),
}


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``measures`` of counts of each whole text.

    Words are separated by ASCII white space.  ``n_repeat_words`` counts the
    words that lie in a window of three words found twice or more.  A null
    text has no words and no lines.
    """
    docs = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    docs = docs.withColumns({
        "_words": F.array_remove(F.split("_text", SPACE), ""),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^ \\t-\\r]")),
    })
    n = F.size("_words")
    docs = docs.withColumn("_windows", F.when(n >= 3, F.slice(F.transform(
        "_words", lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))), F.lit(1), n - 2)))
    # Equal windows are neighbours once sorted; most texts have none.
    docs = docs.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    docs = docs.withColumn("_repeated", F.filter(
        F.transform("_sorted", lambda s, k: F.when(
            F.get("_sorted", k - 1)["w"].eqNullSafe(s["w"]) | F.get("_sorted", k + 1)["w"].eqNullSafe(s["w"]), s["i"])),
        lambda i: i.isNotNull()))
    covered = F.array_distinct(F.flatten(F.transform("_repeated", lambda i: F.array(i, i + 1, i + 2))))
    full = F.filter("_lines", lambda line: F.right(F.rtrim(line), F.lit(1)).isin(*".!?:;\"')"))
    measures = {
        "n_words": n,
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.size(F.split("_text", SYMBOLS)) - 1,
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.size(covered), F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_full_lines": F.size(full),
        "n_capitals": F.length("_text") - F.length(F.regexp_replace("_text", "\\p{Lu}+", "")),
        "n_letters": F.length("_text") - F.length(F.regexp_replace("_text", "\\p{L}+", "")),
        # Letters with ordinary punctuation around them.
        "n_plain_words": F.size(F.filter("_words", lambda w: w.rlike(PLAIN_WORD))),
        "n_distinct_words": F.size(F.array_distinct("_words")),
    }
    return (docs.withColumn("measures", F.struct(*[measures[k].cast("long").alias(k) for k in MEASURES]))
            .drop("_text", "_words", "_lines", "_windows", "_sorted", "_repeated"))


def vote_columns() -> list[Column]:
    """A column for each rule over ``measures``: 1 good, -1 poor, 0 no opinion."""
    def over_measures(sql: str) -> str:
        return " ".join(f"nullif(measures.{word}, 0)" if word in MEASURES and before == "/" else
                        f"measures.{word}" if word in MEASURES else word
                        for before, word in zip(["", *sql.split()], sql.split()))

    return [F.expr(f"case when {m} {poor} then -1 when {m} {good} then 1 else 0 end").cast("tinyint").alias(name)
            for name, (value, poor, good) in RULES.items()
            for m in [f"({over_measures(value.replace('sqrt(n_words)', 'sqrt(greatest(measures.n_words,1))'))})"]]


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good text: the prior, and what each vote of each rule adds.

    ``patterns``: votes of all rules and the number of texts with them.  The
    first guess takes the majority of votes; then estimates of the rules and
    of the texts alternate.  One text of each vote is added to either class,
    so that a rule that never voted some way says little.
    """
    total = sum(count for _, count in patterns)
    if not total:
        return 0.0, [{} for _ in RULES]
    good = [1 / (1 + exp(-2 * sum(votes) - 1)) for votes, _ in patterns]
    for _ in range(rounds):
        weight = [sum(g * c for g, (_, c) in zip(good, patterns)), sum((1 - g) * c for g, (_, c) in zip(good, patterns))]
        prior = log((weight[0] + 1) / (weight[1] + 1))
        says = []
        for rule in range(len(RULES)):
            seen = {vote: [1.0, 1.0] for vote in (-1, 0, 1)}
            for g, (votes, count) in zip(good, patterns):
                seen[votes[rule]][0] += g * count
                seen[votes[rule]][1] += (1 - g) * count
            # A rule may turn out useless, but not to mean the opposite.
            gain = {vote: log(a / (weight[0] + 3)) - log(b / (weight[1] + 3)) for vote, (a, b) in seen.items()}
            says.append({-1: min(0.0, gain[-1]), 0: gain[0], 1: max(0.0, gain[1])})
        good = [1 / (1 + exp(-max(-30, min(30, prior + sum(s[v] for s, v in zip(says, votes)))))) for votes, _ in patterns]
    return prior, says


def judged(docs: DataFrame, text: str = "text", least_words: int = 50, least_quality: float = 0.5,
           keep_text: bool = True) -> DataFrame:
    """``docs`` with ``measures``, ``votes``, ``quality`` (probability of a
    good text), ``base_failed`` and ``kept``; input columns so named are replaced.

    A text fails the base rules with fewer than ``least_words`` words, or if
    over half of its words repeat in windows of three.  Others are kept by
    their quality.  Null and empty texts fail.  The measured rows are written
    to the shared checkpoint folder once and read for both the estimate and
    the result; without ``keep_text`` the text isn't among them.
    """
    found = measured(docs.drop("measures", "votes", "quality", "base_failed", "kept"), text)
    found = materialize((found if keep_text else found.drop(text)).withColumn("votes", F.struct(*vote_columns())))
    failed = (F.col("measures.n_words") < least_words) | (
        100 * F.col("measures.n_repeat_words") > 50 * F.col("measures.n_words"))
    found = found.withColumn("base_failed", failed)
    # Texts that fail anyway would teach the rules about a class of their own.
    counts = found.where("not base_failed").groupBy("votes").count().collect()
    prior, says = estimate([(tuple(row.votes), row["count"]) for row in counts])
    odds = F.lit(prior)
    for name, gain in zip(RULES, says):
        vote = F.col(f"votes.{name}")
        odds = odds + F.when(vote > 0, gain.get(1, 0.0)).when(vote < 0, gain.get(-1, 0.0)).otherwise(gain.get(0, 0.0))
    return (found.withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_quality)))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, columns unchanged."""
    others = [c for c in docs.columns if c != "text"]
    kept = judged(docs.select(F.struct(*others).alias("doc"), "text")).where("kept")
    return kept.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
