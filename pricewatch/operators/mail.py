"""Mail sources: finding each source's latest report e-mail and reading it.

Messages are parsed where their scan partition is (``mapInPandas``).  Jobs
parse only what they need: headers for every message, searchable text for
keyword matching, and bodies or attachments only for each source's latest
message, which a semi-join with the (one row per source) latest-message
table selects before any attachment is decoded.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.functions import mail as M
from pricewatch.functions.workbook import read_cells
from pricewatch.operators.downloads import read_csv
from pricewatch.session import broadcast_small, prepare_python, spread

# Media types of attachments worth reading.
KEPT_TYPES = (
    "application/pdf",
    "text/plain",
    "text/csv",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
)
WORKBOOK_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"


def _map(df: DataFrame, per_row, schema: str, inputs, key: str = "message_id") -> DataFrame:
    """Run ``per_row`` over every row, spread by ``key`` over enough tasks."""
    prepare_python(df.sparkSession)
    columns = [f.split(" ")[0] for f in schema.split(", ")]

    def run(batches):
        for b in batches:
            out = []
            for rec in b.to_dict("records"):
                out.extend(per_row(rec))
            yield pd.DataFrame.from_records(out, columns=columns)

    return spread(df.select(*inputs), key).mapInPandas(run, schema)


# ---- per-message functions (run on executors) ----------------------------------------------

def _headers(rec):
    msg = M.parse_message(rec["raw"])
    parts = M.sub_parts(msg)
    return [(
        rec["message_id"], rec["mailbox"], rec["received_at"], M.sender_address(msg), M.subject(msg),
        M.sent_at(msg), msg.get_content_type() if msg.get("Content-Type") is not None else None,
        len(parts), sum(1 for p in parts if M.is_attachment(p)),
    )]


def _body(rec):
    return [(rec["message_id"], M.plain_body(M.parse_message(rec["raw"])))]


def _attachments(rec):
    msg = M.parse_message(rec["raw"])
    return [(rec["message_id"], pos, name, ctype, len(data), data)
            for pos, name, ctype, data in M.attachments(msg)]


# ---- jobs -----------------------------------------------------------------------------------

SCAN_SCHEMA = (
    "message_id bigint, mailbox string, received_at timestamp, sender string, subject string, "
    "sent_at timestamp, content_type string, n_parts int, n_attachments int"
)


def scan_messages(archive: DataFrame) -> DataFrame:
    """Headers and part counts of every archived message."""
    return _map(archive, _headers, SCAN_SCHEMA, ["message_id", "mailbox", "received_at", "raw"])


def filter_messages(archive: DataFrame, profiles: DataFrame) -> DataFrame:
    """(source, message) pairs where the source's keyword occurs, in any
    case, in the subject or a non-attachment text part of the message.

    All keywords are looked for in one pass over each message, where it is
    parsed; its text stays there.  The keyword list is the profile table's, one
    short text per source."""
    sources: dict[str, list[str]] = {}
    for row in profiles.where("mail_keyword is not null").select("spider", "mail_keyword").collect():
        sources.setdefault(row.mail_keyword.lower(), []).append(row.spider)

    def search(rec: dict) -> list[tuple]:
        msg = M.parse_message(rec["raw"])
        return [(spider, rec["message_id"], rec["received_at"], M.subject(msg))
                for keyword in M.mentioned(M.searchable_text(msg), sources) for spider in sources[keyword]]

    return _map(archive, search, "spider string, message_id bigint, received_at timestamp, subject string",
                ["message_id", "received_at", "raw"])


def latest_source_message(matches: DataFrame) -> DataFrame:
    """Per source, the matching message latest in mailbox order (greatest
    ``message_id``), whatever ``received_at`` says."""
    return matches.groupBy("spider").agg(
        F.max_by(F.struct("message_id", "received_at", "subject"), "message_id").alias("_m")
    ).select("spider", "_m.message_id", "_m.received_at", "_m.subject")


def _of_latest(archive: DataFrame, latest: DataFrame) -> DataFrame:
    """Raw latest messages with their source.  ``latest`` has one row per
    source; AQE broadcasts it at run time from its measured size."""
    return archive.join(latest.select("spider", "message_id"), "message_id")


def _body_of(rec):
    return [(rec["spider"], rec["message_id"], M.plain_body(M.parse_message(rec["raw"])))]


def message_body(archive: DataFrame, latest: DataFrame) -> DataFrame:
    """Plain-text body of each source's latest message."""
    return _map(_of_latest(archive, latest), _body_of, "spider string, message_id bigint, body string",
                ["spider", "message_id", "raw"])


# A standalone six-digit run: no letter, digit or underscore next to it.
CODE_PATTERN = r"(?U)(?<!\w)[0-9]{6}(?!\w)"


def verification_code(bodies: DataFrame, profiles: DataFrame) -> DataFrame:
    """Six-digit sign-in code from the latest sign-in mail of each web source
    that needs one; ``''`` when the body holds none."""
    web = broadcast_small(profiles.where((F.col("channel") == "web") & F.col("mail_keyword").isNotNull()).select("spider"))
    b = bodies.join(web, "spider", "left_semi")
    return b.select("spider", "message_id",
                    F.coalesce(F.regexp_extract("body", CODE_PATTERN, 0), F.lit("")).alias("code"))


ATTACHMENT_SCHEMA = (
    "message_id bigint, att_pos int, filename string, content_type string, n_bytes bigint, content binary"
)


def explode_attachments(archive: DataFrame) -> DataFrame:
    """One row per attachment of every message, with its decoded bytes."""
    return _map(archive, _attachments, ATTACHMENT_SCHEMA, ["message_id", "raw"])


def kept(attachments: DataFrame) -> DataFrame:
    return attachments.where(
        F.col("filename").isNotNull() & (F.col("filename") != "") & F.col("content_type").isin(*KEPT_TYPES)
    )


def _source_attachments(rec):
    return [(rec["spider"], rec["message_id"], pos, name, ctype, len(data), data)
            for pos, name, ctype, data in M.attachments(M.parse_message(rec["raw"]))]


def export_attachments(archive: DataFrame, latest: DataFrame) -> DataFrame:
    """Usable attachments (named PDF, text, CSV or workbook) of each source's
    latest message, with their bytes."""
    att = _map(_of_latest(archive, latest), _source_attachments, "spider string, " + ATTACHMENT_SCHEMA,
               ["spider", "message_id", "raw"])
    return kept(att)


def first_attachment(exported: DataFrame, profiles: DataFrame) -> DataFrame:
    """For mail sources read as one batch, the attachment with the smallest
    file name (ties by position)."""
    src = broadcast_small(profiles.where((F.col("channel") == "mail") & (F.col("batch_by") == "source")).select("spider"))
    e = exported.join(src, "spider", "left_semi")
    return e.groupBy("spider").agg(
        F.min_by(F.struct("message_id", "att_pos", "filename", "content_type"), F.struct("filename", "att_pos")).alias("_a")
    ).select("spider", "_a.message_id", "_a.att_pos", "_a.filename", "_a.content_type")


# ---- workbooks and CSV -----------------------------------------------------------------------

CELL_SCHEMA = ("spider string, message_id bigint, att_pos int, sheet string, sheet_pos int, row_no int, "
               "col_no int, value string")


def _workbook_cells(rec):
    try:
        cells = list(read_cells(rec["content"]))
    except Exception:
        return []
    return [(rec["spider"], rec["message_id"], rec["att_pos"], s, sp, r, c, v) for s, sp, r, c, v in cells]


def load_workbook_cells(exported: DataFrame) -> DataFrame:
    """Every valued cell of every sheet of the kept workbooks; a workbook that
    cannot be read gives no rows."""
    wb = exported.where(F.col("content_type") == WORKBOOK_TYPE)
    return _map(wb, _workbook_cells, CELL_SCHEMA, ["spider", "message_id", "att_pos", "content"])


def trim_workbook_sheets(cells: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sheets shrunk by the source's sheet rule.

    ``first_last`` keeps the first and the highest column and drops rows
    where either is empty.  ``head_tail`` leaves sheets of up to 15 rows
    alone; longer ones drop rows with fewer than 2 non-empty cells and keep
    the first 6 and last 5 remaining rows.  No rule leaves a sheet as it
    is.  Windows run per sheet, which one file bounds.
    """
    rule = broadcast_small(profiles.select("spider", "sheet_trim"))
    c = cells.join(rule, "spider", "left").where(F.col("value").isNotNull() & (F.col("value") != ""))
    sheet = Window.partitionBy("message_id", "att_pos", "sheet_pos")
    row = Window.partitionBy("message_id", "att_pos", "sheet_pos", "row_no")
    c = c.withColumn("_max_row", F.max("row_no").over(sheet)).withColumn(
        "_max_col", F.max("col_no").over(sheet)).withColumn("_row_cells", F.count(F.lit(1)).over(row))
    # first_last: the row needs a value in column 1 and in the highest column.
    ends = F.sum(F.when((F.col("col_no") == 1) | (F.col("col_no") == F.col("_max_col")), 1).otherwise(0)).over(row)
    c = c.withColumn("_ends", ends)
    first_last_keep = ((F.col("col_no") == 1) | (F.col("col_no") == F.col("_max_col"))) & (
        F.col("_ends") == F.when(F.col("_max_col") == 1, 1).otherwise(2))
    # head_tail: rank the remaining rows from both ends (all cells of a row share its rank).
    thin = (F.col("sheet_trim") == "head_tail") & (F.col("_max_row") > 15)
    remaining = c.where(~thin | (F.col("_row_cells") >= 2))
    rw = Window.partitionBy("message_id", "att_pos", "sheet_pos")
    r = remaining.withColumn("_up", F.dense_rank().over(rw.orderBy("row_no"))).withColumn(
        "_down", F.dense_rank().over(rw.orderBy(F.desc("row_no"))))
    keep = (
        F.when(F.col("sheet_trim") == "first_last", first_last_keep)
        .when(thin, (F.col("_up") <= 6) | (F.col("_down") <= 5))
        .otherwise(F.lit(True))
    )
    return r.where(keep).select("spider", "message_id", "att_pos", "sheet", "row_no", "col_no", "value")


def _csv_records(rec):
    rows = list(read_csv(rec["content"]))
    if not rows:
        return []
    header = [h.strip() for h in rows[0]]
    out = []
    for record_no, row in enumerate(rows[1:], start=1):
        if not row or all(cell.strip() == "" for cell in row):
            continue
        lines = [f"{h}: {(row[i].strip() if i < len(row) else '')}" for i, h in enumerate(header)]
        out.append((rec["spider"], rec["message_id"], rec["att_pos"], record_no, "\n".join(lines)))
    return out


def load_csv_records(exported: DataFrame) -> DataFrame:
    """Each kept CSV attachment as one ``header: value`` text per data row."""
    c = exported.where(F.col("content_type") == "text/csv")
    return _map(c, _csv_records, "spider string, message_id bigint, att_pos int, record_no int, content string",
                ["spider", "message_id", "att_pos", "content"])


def kept_attachment_files(archive: DataFrame, profiles: DataFrame) -> DataFrame:
    """Kept attachments of each mail source's latest message, with bytes."""
    latest = latest_source_message(filter_messages(archive, profiles))
    return export_attachments(archive, latest)


def write_attachments(exported: DataFrame, trimmed_cells: DataFrame, path: str) -> None:
    """Store kept attachments for reading, partitioned by source: workbooks
    as their trimmed sheet cells (``path/sheet_cells``), other files as bytes
    (``path/files``).  Fails if ``path`` has them already."""
    files = exported.where(F.col("content_type") != WORKBOOK_TYPE)
    files.write.partitionBy("spider").parquet(f"{path}/files")
    trimmed_cells.write.partitionBy("spider").parquet(f"{path}/sheet_cells")
