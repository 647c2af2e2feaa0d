"""Report files fetched from report URLs: dispatch, text, PDF elements, chunks.

Files are rows of the ``downloads`` table (path, fetched time, bytes).  The
reader for a file follows its extension.  Text work stays in JVM
expressions; PDFs go through a decoder the caller supplies, run per file in
``mapInPandas``.
"""

from __future__ import annotations

import csv
import io
from typing import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.text import head_tail_lines as head_tail_expr
from pricewatch.functions.text import normalize_lines as normalize_expr
from pricewatch.functions.workbook import read_cells
from pricewatch.session import prepare_python, spread

# Reader kind per lower-cased file extension; anything else is unsupported.
KIND_BY_EXTENSION = {"txt": "text", "csv": "csv", "xlsx": "workbook", "xls": "workbook", "pdf": "pdf"}


def extension(path) -> F.Column:
    """Lower-cased text after the last ``.`` of the last path segment; null
    when that segment has no ``.``."""
    seg = F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)
    return F.when(seg.contains("."), F.lower(F.substring_index(seg, ".", -1)))


def kind_of(ext: F.Column) -> F.Column:
    k = None
    for e, kind in KIND_BY_EXTENSION.items():
        k = F.when(ext == e, kind) if k is None else k.when(ext == e, kind)
    return k.otherwise("unsupported")


def dispatch_documents(downloads: DataFrame) -> DataFrame:
    """Per file: extension, reader kind and size in bytes."""
    ext = extension("path")
    return downloads.select(
        "file_id", "spider", "path", ext.alias("ext"), kind_of(ext).alias("kind"),
        F.length("content").cast("bigint").alias("n_bytes"),
    )


def latest_download(downloads: DataFrame) -> DataFrame:
    """Per (spider, url), the newest file (greatest ``fetched_at``, then id)."""
    g = downloads.groupBy("spider", "url").agg(
        F.max_by(F.struct("file_id", "fetched_at", "path"), F.struct("fetched_at", "file_id")).alias("_f")
    )
    return g.select("spider", "url", "_f.file_id", "_f.fetched_at", "_f.path",
                    kind_of(extension(F.col("_f.path"))).alias("kind"))


def load_text_documents(downloads: DataFrame) -> DataFrame:
    """Text files decoded as UTF-8, line breaks untouched; invalid bytes
    become U+FFFD."""
    t = downloads.where(kind_of(extension("path")) == "text")
    return t.select("file_id", "spider", F.make_valid_utf8(F.col("content").cast("string")).alias("content"))


def normalize_lines(texts: DataFrame) -> DataFrame:
    """Non-blank stripped lines of each text, and their count."""
    c = normalize_expr("content")
    return texts.select(
        "file_id", c.alias("content"),
        F.when(c == "", 0).otherwise(F.size(F.split(c, "\n"))).cast("int").alias("n_lines"),
    )


def head_tail_lines(normalized: DataFrame) -> DataFrame:
    """First two lines and the last line of each normalized text."""
    return normalized.select("file_id", head_tail_expr("content").alias("content"))


# ---- workbook and CSV cells -------------------------------------------------------------------

# Fields may be as long as a file.
csv.field_size_limit(2**31 - 1)

FILE_CELL_SCHEMA = ("doc_key string, spider string, sheet_pos int, sheet string, row_no int, col_no int, "
                    "value string")


def read_csv(data: bytes):
    """Rows of a CSV file; invalid bytes become U+FFFD."""
    return csv.reader(io.StringIO(bytes(data).decode("utf-8", errors="replace"), newline=""))


def _file_cells(kind: str, name: str, content: bytes):
    if kind == "workbook":
        return [(pos, sheet, row, col, value) for sheet, pos, row, col, value in read_cells(content)]
    return [(0, name, row, col, value) for row, values in enumerate(read_csv(content), start=1)
            for col, value in enumerate(values, start=1)]


def load_cells(files: DataFrame) -> DataFrame:
    """Every non-blank cell of workbook and CSV files (``doc_key, spider,
    kind, name, content`` rows), rows and columns counted from 1.  A CSV file
    is one sheet; a file that cannot be read gives no cells."""
    prepare_python(files.sparkSession)
    columns = [f.split(" ")[0] for f in FILE_CELL_SCHEMA.split(", ")]

    def run(batches):
        for b in batches:
            out = []
            for key, spider, kind, name, content in zip(b["doc_key"], b["spider"], b["kind"], b["name"], b["content"]):
                try:
                    cells = _file_cells(kind, name, content)
                except Exception:
                    continue
                out.extend((key, spider, *cell) for cell in cells if cell[-1] is not None and cell[-1].strip() != "")
            yield pd.DataFrame.from_records(out, columns=columns)

    tables = files.where(F.col("kind").isin("workbook", "csv")).select("doc_key", "spider", "kind", "name", "content")
    return spread(tables, "doc_key").mapInPandas(run, FILE_CELL_SCHEMA)


def unreadable_files(files: DataFrame, pdf_decoder: Decoder) -> DataFrame:
    """``doc_key`` and ``error`` of the workbooks, CSV files and PDFs among
    ``files`` (as for ``load_cells``) that can't be read."""
    prepare_python(files.sparkSession)

    def error_of(kind: str, name: str, content: bytes) -> str | None:
        try:
            for _ in pdf_decoder(bytes(content)) if kind == "pdf" else _file_cells(kind, name, content):
                pass
        except Exception as exc:
            return f"{type(exc).__name__}: {exc}"
        return None

    def run(batches):
        for b in batches:
            errors = [error_of(*row) for row in zip(b["kind"], b["name"], b["content"])]
            yield pd.DataFrame({"doc_key": b["doc_key"], "error": pd.Series(errors, index=b.index, dtype=object)})

    known = files.where(F.col("kind").isin("workbook", "csv", "pdf")).select("doc_key", "kind", "name", "content")
    return spread(known, "doc_key").mapInPandas(run, "doc_key string, error string").where("error is not null")


# ---- PDF elements ---------------------------------------------------------------------------

ELEMENT_SCHEMA = "doc_key string, spider string, pos int, kind string, text string, error string"

Decoder = Callable[[bytes], Iterable[tuple]]


def _unescape_pdf_string(s: str) -> str:
    out, i = [], 0
    while i < len(s):
        ch = s[i]
        if ch != "\\":
            out.append(ch)
            i += 1
            continue
        i += 1
        if i >= len(s):
            break
        ch = s[i]
        if ch in "01234567":
            j = i
            while j < len(s) and j < i + 3 and s[j] in "01234567":
                j += 1
            out.append(chr(int(s[i:j], 8)))
            i = j
            continue
        out.append({"n": "\n", "r": "\r", "t": "\t", "b": "\b", "f": "\f"}.get(ch, ch))
        i += 1
    return "".join(out)


def simple_pdf_decoder(data: bytes):
    """Decode the text lines of uncompressed PDF text streams.

    Yields ``(kind, text)`` per shown line: ``title`` for a line whose
    letters are all upper case, ``text`` otherwise; empty lines separate
    nothing and are skipped.  Raises ``ValueError`` when the bytes are not a
    readable PDF.  Callers with real-world PDFs supply their own decoder.
    """
    if not data.startswith(b"%PDF"):
        raise ValueError("not a PDF")
    body = data.decode("latin-1")
    found = False
    start = 0
    while True:
        s = body.find("stream", start)
        if s < 0:
            break
        e = body.find("endstream", s)
        if e < 0:
            raise ValueError("unterminated stream")
        start = e + 9
        if body[s - 3:s] == "end":
            continue
        chunk = body[s + 6:e]
        i = 0
        while i < len(chunk):
            if chunk[i] == "(":
                depth, j, buf = 1, i + 1, []
                while j < len(chunk) and depth:
                    c = chunk[j]
                    if c == "\\" and j + 1 < len(chunk):
                        buf.append(chunk[j:j + 2])
                        j += 2
                        continue
                    if c == "(":
                        depth += 1
                    elif c == ")":
                        depth -= 1
                        if depth == 0:
                            break
                    buf.append(c)
                    j += 1
                text = _unescape_pdf_string("".join(buf)).strip()
                found = True
                if text:
                    letters = [c for c in text if c.isalpha()]
                    kind = "title" if letters and all(c.isupper() for c in letters) else "text"
                    yield kind, text
                i = j + 1
            else:
                i += 1
    if not found:
        raise ValueError("no text found")


def pdf_files(downloads: DataFrame) -> DataFrame:
    """PDF downloads keyed for element extraction."""
    return downloads.where(kind_of(extension("path")) == "pdf").select(
        F.concat(F.lit("file:"), F.col("file_id").cast("string")).alias("doc_key"), "spider", "content"
    )


def load_pdf_elements(files: DataFrame, decoder: Decoder = simple_pdf_decoder) -> DataFrame:
    """Ordered elements of each PDF (``doc_key, spider, content`` rows) by a
    caller-supplied decoder; a file the decoder rejects gives one row with
    empty text and the error."""
    prepare_python(files.sparkSession)

    def run(batches):
        for b in batches:
            out = []
            for key, spider, content in zip(b["doc_key"], b["spider"], b["content"]):
                try:
                    found = [(key, spider, pos, kind, text, None)
                             for pos, (kind, text) in enumerate(decoder(bytes(content)))]
                except Exception as exc:
                    found = [(key, spider, 0, None, "", f"{type(exc).__name__}: {exc}")]
                out.extend(found)
            yield pd.DataFrame.from_records(out, columns=["doc_key", "spider", "pos", "kind", "text", "error"])

    return spread(files.select("doc_key", "spider", "content"), "doc_key").mapInPandas(run, ELEMENT_SCHEMA)


def concat_elements(elements: DataFrame) -> DataFrame:
    """Each document's element texts in order, with no separator.  One
    document's elements are bounded by its file, so gathering them per
    document is safe."""
    ordered = F.sort_array(F.collect_list(F.struct("pos", "text")))
    return elements.groupBy("doc_key", "spider").agg(
        F.array_join(F.transform(ordered, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("content"),
        F.max("error").alias("error"),
    )


def chunk_by_title(elements: DataFrame, max_chars: int = 4000, soft_max: int = 3800,
                   combine_under: int = 2000) -> DataFrame:
    """Chunks of each document, opened at titles.

    Elements are packed in order, joined by a blank line.  A title opens a
    new chunk unless the current chunk is still under ``combine_under``
    characters (small sections are merged); any other element joins the
    current chunk while it is under ``soft_max``.  No join may take a chunk
    past ``max_chars``; a single element longer than that is cut into
    ``max_chars`` pieces.  One document's elements are bounded by its file,
    so they are gathered per document.
    """
    e = elements.where(F.col("error").isNull() & (F.col("text") != ""))
    per_doc = e.groupBy("doc_key", "spider").agg(
        F.sort_array(F.collect_list(F.struct("pos", "kind", "text"))).alias("els")
    )

    def pack(acc, x):
        last = F.element_at(acc, -1)
        grown = F.concat(last, F.lit("\n\n"), x["text"])
        room = F.when(x["kind"] == "title", F.lit(combine_under)).otherwise(F.lit(soft_max))
        joins = (F.size(acc) > 0) & (F.length(last) < room) & (F.length(grown) <= F.lit(max_chars))
        return F.when(joins, F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(grown))).otherwise(
            F.concat(acc, F.array(x["text"]))
        )

    packed = per_doc.select(
        "doc_key", "spider", F.aggregate("els", F.array().cast("array<string>"), pack).alias("chunks")
    )
    pieces = F.flatten(F.transform("chunks", lambda c: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.length(c) / F.lit(max_chars)).cast("int") - 1, F.lit(0))),
        lambda i: F.substring(c, i * max_chars + 1, max_chars),
    )))
    out = packed.select("doc_key", "spider", F.posexplode(pieces).alias("chunk_no", "text"))
    return out.select("doc_key", "spider", F.col("chunk_no").cast("int").alias("chunk_no"), "text",
                      F.length("text").alias("n_chars"))


# ---- reference SQL (DuckDB), used by the tests to check the jobs above ------------------

_SEG = "regexp_extract(path, '[^/]*$', 0)"
_EXT = f"CASE WHEN strpos({_SEG}, '.') > 0 THEN lower(regexp_extract({_SEG}, '[^.]*$', 0)) END"
_KIND = (f"CASE {_EXT} WHEN 'txt' THEN 'text' WHEN 'csv' THEN 'csv' WHEN 'xlsx' THEN 'workbook' "
         f"WHEN 'xls' THEN 'workbook' WHEN 'pdf' THEN 'pdf' ELSE 'unsupported' END")
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

DISPATCH_DOCUMENTS_SQL = f"""
SELECT file_id, spider, path, {_EXT} AS ext, {_KIND} AS kind, CAST(octet_length(content) AS BIGINT) AS n_bytes
FROM downloads
"""

LATEST_DOWNLOAD_SQL = f"""
SELECT spider, url, file_id, fetched_at, path, {_KIND} AS kind FROM (
  SELECT spider, url, arg_max(file_id, (fetched_at, file_id)) AS file_id, max(fetched_at) AS fetched_at,
         arg_max(path, (fetched_at, file_id)) AS path
  FROM downloads GROUP BY spider, url
)
"""

LOAD_TEXT_DOCUMENTS_SQL = f"""
SELECT file_id, spider, decode(content) AS content FROM downloads WHERE {_KIND} = 'text'
"""

NORMALIZE_LINES_BODY_SQL = f"""
texts AS ({LOAD_TEXT_DOCUMENTS_SQL}),
normalized AS (
  SELECT file_id, array_to_string(kept, chr(10)) AS content, CAST(len(kept) AS INTEGER) AS n_lines FROM (
    SELECT file_id, list_filter(
             list_transform(regexp_split_to_array(content, '\\r\\n|\\r|\\n'),
                            lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')),
             lambda x: x <> '') AS kept
    FROM texts
  )
)
"""

NORMALIZE_LINES_SQL = f"""
WITH {NORMALIZE_LINES_BODY_SQL}
SELECT * FROM normalized
"""

HEAD_TAIL_LINES_SQL = f"""
WITH {NORMALIZE_LINES_BODY_SQL}
SELECT file_id,
       CASE WHEN content = '' THEN '' ELSE array_to_string(
         list_filter(string_split(content, chr(10)), lambda x, i: i <= 2 OR i > len(string_split(content, chr(10))) - 1),
         chr(10)) END AS content
FROM normalized
"""
