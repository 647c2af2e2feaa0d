"""Finding page elements by description on saved pages.

Navigation needs the path of a few described elements per page (sign-in
fields, buttons, the report-date link).  Candidate elements are exploded
from each page once; each target is an equi-join on the
element's tag plus a test of its attributes, and candidates are ranked by
how well their text, or a part of it, fits the target's expected text.  A target without candidates is reported as
``Element not found``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.functions import markup as M
from pricewatch.operators.pages import map_pages
from pricewatch.session import broadcast_small

NOT_FOUND = "Element not found"

# Described elements: target name, tag, attribute test (name=value, or ''),
# whether it must sit in a table, and the text it is expected to carry.
TARGETS = (
    ("username field", "input", "type=text", False, ""),
    ("email field", "input", "type=email", False, ""),
    ("password field", "input", "type=password", False, ""),
    ("sign-in button", "button", "", False, "sign in"),
    ("submit input", "input", "type=submit", False, "sign in"),
    ("report date link", "a", "", True, "00/00/0000"),
    ("next page link", "a", "", False, "next"),
)

SEARCHED = frozenset(("a", "input", "button", "select", "textarea", "form"))
ELEMENTS = "array<struct<tag string, path string, text string, attrs map<string,string>, in_table boolean>>"


def page_elements(pages: DataFrame) -> DataFrame:
    """Candidate elements (links, inputs, buttons, forms) of each page."""
    def read(row: dict) -> str:
        markup = M.lines_joined(row["html"])
        nodes = M.parse(markup, as_browsers=True)
        return json.dumps([{"tag": nodes[no].tag, "path": path, "attrs": M.attributes(markup, nodes[no]), "in_table": nodes[no].table >= 0,
                            "text": " ".join(filter(None, (n.text.strip() for n in nodes[no : nodes[no].last + 1])))}
                           for no, path in M.paths(nodes, SEARCHED).items()])

    found = map_pages(pages.select("snapshot_id", "spider", "html"), read, "found", "string")
    return found.select("snapshot_id", "spider", F.explode(F.from_json("found", ELEMENTS)).alias("element")).select("snapshot_id", "spider", "element.*")


def targets(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(TARGETS), "target string, tag string, attr string, in_table boolean, expected string")


# What a match counts when words are in another order, and when the wanted text is only a part.
REORDERED, PARTIAL = 0.95, 0.9


def similarity(text: Column, wanted: Column) -> Column:
    """How well an element's text fits the wanted one, from 0 to 1: the best of
    the whole texts, their words in alphabetical order, and any run of as many
    words as the wanted text has.  Case is ignored and digits are alike."""
    def words(c: Column) -> Column:
        return F.filter(F.split(F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), "[0-9]", "0"), r"[^\p{L}\p{N}/]+", " "), " "), lambda w: w != "")

    def ratio(a: Column, b: Column) -> Column:
        return 1.0 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))

    def joined(c: Column) -> Column:
        return F.array_join(c, " ")

    found, sought = words(text), words(wanted)
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(found) - F.size(sought) + 1, F.lit(1))),
                       lambda i: ratio(joined(F.slice(found, i, F.size(sought))), joined(sought)))
    part = F.when(F.size(sought) > 0, F.array_max(runs) * PARTIAL)
    return F.greatest(ratio(joined(found), joined(sought)), ratio(joined(F.array_sort(found)), joined(F.array_sort(sought))) * REORDERED, part)


def locate_elements(elements: DataFrame, pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """Every (page, target) with its candidate elements and their similarity;
    a target with no candidate on a page gives one ``Element not found``
    row.  ``wanted`` is the target table (a handful of rows, broadcast after
    a size check to the join on tag)."""
    t = broadcast_small(wanted)
    attr_name = F.substring_index(F.col("t.attr"), "=", 1)
    attr_value = F.substring_index(F.col("t.attr"), "=", -1)
    e = elements.alias("e").join(t.alias("t"), F.col("e.tag") == F.col("t.tag"))
    attr_ok = (F.col("t.attr") == "") | F.coalesce(
        F.lower(F.try_element_at(F.col("e.attrs"), attr_name)) == attr_value, F.lit(False))
    placed = ~F.col("t.in_table") | F.col("e.in_table")
    cand = e.where(attr_ok & placed).select(
        "e.snapshot_id", "e.spider", "t.target", "e.path", "e.text",
        similarity(F.col("e.text"), F.col("t.expected")).alias("score"))
    names = F.array(*[F.lit(r.target) for r in wanted.select("target").distinct().collect()])
    markers = pages.select("snapshot_id", "spider").distinct().select(
        "snapshot_id", "spider", F.explode(names).alias("target"), F.lit(NOT_FOUND).alias("path"),
        F.lit(None).cast("string").alias("text"), F.lit(0.0).alias("score"))
    both = cand.unionByName(markers)
    found = F.count_if(F.col("path") != NOT_FOUND).over(Window.partitionBy("snapshot_id", "target"))
    return both.withColumn("_found", found).where((F.col("path") != NOT_FOUND) | (F.col("_found") == 0)).drop("_found")


def fuzzy_best_match(candidates: DataFrame) -> DataFrame:
    """Per (page, target): drop ``Element not found``, pick the most similar
    candidate and keep the others, best first, as fallbacks.  One page's
    candidates are bounded by the page, so they are ranked per group."""
    c = candidates.where(F.col("path") != NOT_FOUND)
    entry = F.struct((-F.col("score")).alias("neg"), F.col("path").alias("path"), F.col("text").alias("text"))
    g = c.groupBy("snapshot_id", "spider", "target").agg(F.sort_array(F.collect_list(entry)).alias("_r"))
    best = F.col("_r")[0]
    return g.select(
        "snapshot_id", "spider", "target", best["path"].alias("path"), best["text"].alias("text"),
        (-best["neg"]).alias("score"),
        F.transform(F.slice("_r", 2, F.size("_r")), lambda x: x["path"]).alias("fallbacks"),
    )
