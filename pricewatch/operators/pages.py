"""Reducing saved web pages to their useful text and tables.

One small Python step reads each page into a list of nodes (``page_nodes``).
Everything else is DataFrame functions on that list: an element's content is
one slice of it.  Rows are spread by page first, so every copy of a page lands
in one task and only the first copy is read.  Which pages a job reads is decided
by a broadcast join with the ``source_profiles`` table before any Python runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.functions import markup as M
from pricewatch.functions.text import DECIMAL_TEXT, WHITE_SPACE, price_text_to_decimal, strip_ws, to_price
from pricewatch.session import broadcast_small, prepare_python, spread

# Elements removed with their content before text is read: scripts, styling and formatting.
DROP_TAGS = ("style", "script", "meta", "img", "b", "i", "u", "font", "small", "big", "center", "head", "option")
CHART_DIV_ID = "full-chart-content"
SKELETON_DROP = ("em", "strong")

NODES = "array<struct<no int, tag string, last int, table int, text string>>"


def page_rows(snapshots: DataFrame, profiles: DataFrame, where=None) -> DataFrame:
    """Status-200 snapshots of profiled sources with the profile fields page
    reading needs, optionally narrowed by a profile condition."""
    prof = profiles.select("spider", "extra_drop_tags", "cap_rows", "content_mode")
    if where is not None:
        prof = prof.where(where)
    good = snapshots.where(F.col("status_code") == 200).select("snapshot_id", "spider", "html")
    return good.join(broadcast_small(prof), "spider")


def map_pages(pages: DataFrame, read: Callable[[dict], object], result: str, kind: str) -> DataFrame:
    """``pages`` with ``read(row)`` as column ``result`` instead of ``html``,
    once for each ``snapshot_id``."""
    prepare_python(pages.sparkSession)
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in pages.schema if f.name != "html"]
    of_result = kind if isinstance(kind, str) else kind.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            new = [i for i, page in enumerate(batch.column("snapshot_id").to_pylist()) if not (page in seen or seen.add(page))]
            rows = batch.take(pa.array(new, pa.int64()))
            columns = [rows.column(name.split(" ")[0]) for name in kept]
            yield pa.record_batch([*columns, _as_arrow([read(row) for row in rows.to_pylist()], of_result)],
                                  [*(name.split(" ")[0] for name in kept), result])

    return spread(pages, "snapshot_id").mapInArrow(run, ", ".join([*kept, f"{result} {of_result}"]))


def _as_arrow(values: list, kind: str) -> pa.Array:
    """Lists of nodes column by column; anything else as it is."""
    if kind != NODES:
        return pa.array(values, pa.string())
    ends = [0]
    for nodes in values:
        ends.append(ends[-1] + len(nodes))
    flat = [node for nodes in values for node in nodes]
    columns = list(zip(*flat)) or [()] * len(M.Node._fields)
    kinds = (pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.string())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(column, k) for column, k in zip(columns, kinds)], M.Node._fields[:5]))


# ---- what is read and what is left out -----------------------------------------------

def noise(markup: str, nodes: list[M.Node], extra: list[str] | None) -> list[M.Node]:
    """The first chart block and all scripts, styles and formatting elements."""
    names = {*DROP_TAGS, *(extra or ())}
    chart = next((n for n in nodes if n.tag == "div" and M.attributes(markup, n).get("id") == CHART_DIV_ID), None)
    return [n for n in nodes if n.tag in names or n is chart]


def _as_browsers(row: dict) -> list[M.Node]:
    return M.parse(M.lines_joined(row["html"]), as_browsers=True)


def _pruned(row: dict) -> list[M.Node]:
    markup = M.lines_joined(row["html"])
    nodes = M.parse(markup)
    return M.without(nodes, noise(markup, nodes, row["extra_drop_tags"]))


def _visible(row: dict) -> list[M.Node]:
    nodes = M.parse(M.lines_joined(row["html"]))
    return M.without(nodes, [n for n in nodes if n.tag in ("script", "style")])


def _by_recipe(row: dict) -> list[M.Node]:
    if row["content_mode"] == "named_tables":
        return _as_browsers(row)
    nodes = _pruned(row)
    return M.without(nodes, M.middle_rows(nodes, 25, 5)) if row["cap_rows"] else nodes


def page_nodes(pages: DataFrame, read: Callable[[dict], list[M.Node]] = _as_browsers) -> DataFrame:
    """``pages`` with their ``nodes``, in document order: number ``no``, ``tag``
    (empty for text), number of the ``last`` descendant, of the innermost
    ``table`` around, and ``text``."""
    return map_pages(pages, read, "nodes", NODES)


# ---- parts of a list of nodes ----------------------------------------------------------

def content(nodes: Column, node: Column) -> Column:
    """Everything inside ``node``; ``nodes`` is a list that has it."""
    return F.slice(nodes, node["no"] - nodes[0]["no"] + 2, node["last"] - node["no"])


def tagged(nodes: Column, *tags: str) -> Column:
    return F.filter(nodes, lambda n: n["tag"].isin(*tags))


def texts(nodes: Column) -> Column:
    return F.transform(tagged(nodes, ""), lambda n: n["text"])


def stripped_texts(nodes: Column) -> Column:
    return F.filter(F.transform(texts(nodes), strip_ws), lambda t: t != "")


def lines(text: Column) -> Column:
    """Text with each line stripped and blank lines left out."""
    return F.array_join(F.filter(F.transform(F.split(text, "\n"), strip_ws), lambda t: t != ""), "\n")


def all_text(nodes: Column) -> Column:
    return lines(F.array_join(texts(nodes), "\n"))


def table_texts(nodes: Column) -> Column:
    """The text of each table, nested ones on their own too."""
    return F.transform(tagged(nodes, "table"), lambda t: F.array_join(stripped_texts(content(nodes, t)), "\n"))


def date_link(nodes: Column) -> Column:
    """Text of the first link that stands inside a table."""
    link = F.get(F.filter(nodes, lambda n: (n["tag"] == "a") & (n["table"] >= 0)), 0)
    return F.when(link.isNotNull(), strip_ws(F.array_join(texts(content(nodes, link)), "")))


def page_tables(pages: DataFrame) -> DataFrame:
    """One row per table of ``pages`` (with ``nodes``), nested ones included:
    ``table_no`` from 0 and its ``rows``.  A row says whether it is the table's
    ``own`` or a nested one's, and has its ``cells``: ``head`` (a ``th``) and
    ``text``, all its texts stripped and joined."""
    nodes = F.col("nodes")

    def cells(row: Column) -> Column:
        own = F.filter(content(nodes, row), lambda n: n["tag"].isin("td", "th") & (n["table"] == row["table"]))
        return F.transform(own, lambda c: F.struct((c["tag"] == "th").alias("head"), F.array_join(
            F.transform(texts(content(nodes, c)), strip_ws), "").alias("text")))

    # Built inside the exploded list, so later steps read the rows and don't build them again.
    tables = F.transform(tagged(nodes, "table"), lambda t: F.struct(F.transform(tagged(content(nodes, t), "tr"), lambda r: F.struct(
        (r["table"] == t["no"]).alias("own"), cells(r).alias("cells"))).alias("rows")))
    others = [c for c in pages.columns if c != "nodes"]
    return pages.select(*others, F.posexplode(tables).alias("table_no", "table")).select(*others, "table_no", "table.rows")


# ---- jobs --------------------------------------------------------------------------------

def _page_contents(snapshots: DataFrame, profiles: DataFrame, mode: str, text: Column) -> DataFrame:
    pages = page_nodes(page_rows(snapshots, profiles, F.col("content_mode") == mode), _pruned)
    return pages.select("snapshot_id", "spider", text.alias("content"))


def page_text(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Visible text lines of pruned pages of ``page_text`` sources."""
    return _page_contents(snapshots, profiles, "page_text", all_text(F.col("nodes")))


def first_table_text(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Text of the first remaining table of pruned pages (null without one)."""
    return _page_contents(snapshots, profiles, "first_table", F.get(table_texts(F.col("nodes")), 0))


def all_tables_text(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Text of every remaining table of pruned pages, joined by a space."""
    return _page_contents(snapshots, profiles, "all_tables", F.array_join(table_texts(F.col("nodes")), " "))


def _report_pages(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    pages = page_rows(snapshots, profiles, F.col("content_mode") == "named_tables")
    return page_nodes(pages.select("snapshot_id", "html"))


def report_date(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Publication date text of report pages: the first link inside a table."""
    return _report_pages(snapshots, profiles).select("snapshot_id", date_link(F.col("nodes")).alias("date_text"))


def named_cells(pages: DataFrame, skip: int = 3) -> DataFrame:
    """Cells of the named tables of ``pages`` (with ``nodes``) after the first
    ``skip``: row 0 has the table's name, row 1 the headers.  Tables without
    either, or with a row of more cells than headers, are left out."""
    rows = F.col("rows")

    def values(row: Column, head: bool) -> Column:
        return F.transform(F.filter(row["cells"], lambda c: c["head"] == head), lambda c: c["text"])

    dated = pages.withColumn("date_text", date_link(F.col("nodes")))
    tables = (page_tables(dated).where((F.col("table_no") >= skip) & (F.size("rows") >= 2))
              .withColumns({"table_name": F.get(values(F.get(rows, 0), True), 0), "headers": values(F.get(rows, 1), True),
                            "data": F.transform(F.slice("rows", 3, F.size("rows")), lambda r: values(r, False))})
              .where(F.col("table_name").isNotNull() & (F.size("headers") >= F.coalesce(F.array_max(F.transform("data", F.size)), F.lit(0)))).drop("rows"))
    found = tables.select("*", F.posexplode("data").alias("row", "row_values")).select("*", F.posexplode("headers").alias("col_no", "header"))
    return found.withColumns({"row_no": F.col("row") + 2, "value": F.get("row_values", F.col("col_no"))}).drop("headers", "data", "row", "row_values")


def named_table_records(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Long cell table of report pages' named tables (first three skipped)."""
    return named_cells(_report_pages(snapshots, profiles)).select(
        "snapshot_id", "table_no", "table_name", "date_text", "row_no", "col_no", "header", "value")


def cap_table_rows(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows kept when every table of a capped source's pages is cut to its
    first 25 and last 5 rows."""
    nodes = F.col("nodes")
    counts = page_nodes(page_rows(snapshots, profiles, F.col("cap_rows")).select("snapshot_id", "html")).select(
        "snapshot_id", F.posexplode(F.transform(tagged(nodes, "table"), lambda t: F.size(tagged(content(nodes, t), "tr")))).alias("table_no", "n_rows"))
    rows = counts.where("n_rows > 0").select("*", F.explode(F.expr("sequence(0, n_rows - 1)")).alias("row_no"))
    return rows.where("row_no < 25 or row_no >= n_rows - 5").select("snapshot_id", "table_no", "row_no", "n_rows")


def web_modes() -> Column:
    """Profiles whose documents are web pages (not downloads or mail)."""
    return (F.col("content_mode") != "document") & (F.col("content_mode") != "attachment")


def prune_html(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pages without chart blocks, scripts, styles, formatting elements and the
    source's extra tags, which go with their text; the rest stays as it is."""
    def read(row: dict) -> str:
        markup = M.lines_joined(row["html"])
        return M.cut(markup, noise(markup, M.parse(markup), row["extra_drop_tags"]))

    return map_pages(page_rows(snapshots, profiles, web_modes()), read, "pruned", "string").select(
        "snapshot_id", "spider", F.col("pruned").alias("html"))


def page_skeleton(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Small markup skeletons for element search: pruned (also ``em`` and
    ``strong``), tables cut to 5 + 5 rows, references decoded, one line."""
    def read(row: dict) -> str:
        markup = M.lines_joined(row["html"])
        nodes = M.parse(markup)
        removed = noise(markup, nodes, [*(row["extra_drop_tags"] or ()), *SKELETON_DROP])
        return M.cut(markup, removed + M.middle_rows(nodes, 5, 5))

    pages = map_pages(page_rows(snapshots, profiles, web_modes()), lambda row: M.decode(read(row)), "markup", "string")
    return pages.select("snapshot_id", "spider", _one_line("markup").alias("skeleton")).withColumn("n_chars", F.length("skeleton"))


def clean_page_content(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every good page of a web source by its source's full recipe: long tables
    cut to 25 + 5 rows where it asks for that, pruned, then read in its content
    mode.  Pages of named tables give one line per table record, unpruned."""
    nodes, mode = F.col("nodes"), F.col("content_mode")
    pages = page_nodes(page_rows(snapshots, profiles, web_modes()), _by_recipe).drop("extra_drop_tags", "cap_rows")
    text = all_text(nodes)
    text_lines = F.split(text, "\n")
    ends = F.when(F.size(text_lines) > 3, F.concat(F.slice(text_lines, 1, 2), F.slice(text_lines, -1, 1))).otherwise(text_lines)
    # Per page, so no table has to be put together again from its cells.
    rows = F.transform(tagged(nodes, "tr"), lambda r: F.array_join(stripped_texts(content(nodes, r)), " | "))
    records = F.array_join(F.concat(F.array(F.coalesce(date_link(nodes), F.lit(""))), F.filter(rows, lambda r: r != "")), "\n")
    return pages.select("snapshot_id", "spider", "content_mode", F.when(mode == "named_tables", records)
                        .when(mode == "first_table", F.get(table_texts(nodes), 0))
                        .when(mode == "all_tables", F.array_join(table_texts(nodes), " "))
                        .when(mode == "head_tail", F.array_join(ends, "\n")).otherwise(text).alias("content"))


def _one_line(text: str) -> Column:
    return strip_ws(F.translate(text, "\n\r\t", ""))


def flatten_markup(snapshots: DataFrame) -> DataFrame:
    """Each distinct page as one line of text with references decoded."""
    pages = map_pages(snapshots.select("snapshot_id", "html"), lambda row: M.decode(row["html"]), "markup", "string")
    return pages.select("snapshot_id", _one_line("markup").alias("text"))


# ---- prices out of named tables ----------------------------------------------------------

# Price headers in priority order; pairs need both values.
PRICE_HEADERS = ("top third", "bottom third", "mostly high", "mostly low", "high", "low", "wtd avg", "price")


def select_prices(cells: DataFrame) -> DataFrame:
    """Per table data row: the item (value under the first header) and the
    published prices by priority: [top third, bottom third], [mostly high,
    mostly low], [high, low], [wtd avg], [price]; ``[0]`` when none is
    present (listed without a price)."""
    h = F.lower(strip_ws(F.col("header")))
    v = price_text_to_decimal(F.col("value"))

    def first_for(name):
        hit = (h == name) & v.isNotNull()
        return F.min_by(F.when(hit, v), F.when(hit, F.col("col_no")))

    g = cells.groupBy("snapshot_id", "table_no", "row_no").agg(
        F.min_by("value", "col_no").alias("item"),
        *[first_for(n).alias(n.replace(" ", "_")) for n in PRICE_HEADERS],
    )

    def pair(a, b):
        return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.array(a, b))

    def one(a):
        return F.when(F.col(a).isNotNull(), F.array(a))

    prices = F.coalesce(
        pair("top_third", "bottom_third"), pair("mostly_high", "mostly_low"), pair("high", "low"),
        one("wtd_avg"), one("price"), F.array(F.lit(0).cast("decimal(18,6)")),
    )
    return g.select("snapshot_id", "table_no", "row_no", "item", prices.alias("prices"))


BLOCKS = ("tr", "p", "div", "li", "br", "table", "title", "pre", "h1", "h2", "h3", "h4", "h5", "h6")


def request_texts(pages: DataFrame) -> DataFrame:
    """Text a model request carries for each of ``pages`` (``snapshot_id``,
    ``html``): all that is visible, since any row may hold a series that is asked
    for.  A table row is one line, its cells parted by ``|``."""
    parts = F.transform("nodes", lambda n: F.when(n["tag"].isin(*BLOCKS), "\n").when(n["tag"].isin("td", "th"), " | ")
                        .otherwise(F.translate(n["text"], "\n", " ")))
    text = F.regexp_replace(lines(F.array_join(parts, "")), r"(?m)^\|\s*", "")
    return page_nodes(pages.select("snapshot_id", "html"), _visible).select("snapshot_id", lines(text).alias("content"))


def cell_numbers(pages: DataFrame) -> DataFrame:
    """Per page (``snapshot_id``, ``html``), the different ``numbers`` that
    fill a table cell, ``$``, ``,`` and white space aside."""
    nodes = F.col("nodes")
    found = F.transform(tagged(nodes, "td", "th"), lambda c: F.regexp_replace(
        F.array_join(texts(content(nodes, c)), ""), rf"[$,]|{WHITE_SPACE}", ""))
    numbers = F.array_sort(F.array_distinct(F.filter(found, lambda t: t.rlike(DECIMAL_TEXT))))
    return page_nodes(pages.select("snapshot_id", "html")).select("snapshot_id", F.transform(numbers, to_price).alias("numbers"))
