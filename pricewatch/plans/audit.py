"""The whole audit as one lazy plan.

alerts, catalog, matchings --enrich--> work list --route, batch--> batches
batches --pick each batch's document--> documents --read--> quotes
batches + quotes --match, latest--> extracted --reconcile--> ranked report

Only the documents some batch actually reads are parsed: the latest good
page of a web batch, the latest download of a file batch, and the kept
attachments of each mail source's latest message.  Joins shuffle on
``(spider, batch_key)``, ``doc_key`` and ``sic``; the fixed profile table
is broadcast.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.operators import alerts as al
from pricewatch.operators import categorize as cz
from pricewatch.operators import downloads as dl
from pricewatch.operators import extract as ex
from pricewatch.operators import mail as ml
from pricewatch.operators import model as md
from pricewatch.operators import pages as pg
from pricewatch.operators import reconcile as rc
from pricewatch.operators import routing as rt
from pricewatch.operators.snapshots import latest_snapshot
from pricewatch.session import materialize
from pricewatch.sources.tables import Tables


class Base:
    """Cleaned alerts, enriched series and the routed work list of one run,
    computed once and shared by every stage (the work list is written as a
    stage table)."""

    def __init__(self, t: Tables):
        self.clean = al.clean_alerts(t.alerts)
        self.enriched = al.enrich_alerts(self.clean, t.series_catalog, t.scrape_matchings)
        labels = t.category_assignments
        known = materialize(rt.build_work_list(self.enriched, t.source_profiles, labels, keep_batch_by=True))
        # Series without a stored category are routed by the one that their wording suggests.
        guessed = cz.categorize(cz.category_series(known, self.enriched), labels, t.guide_categories,
                                wordings=cz.catalog_wordings(t.series_catalog)).where(
            "not labelled and category is not null").select(
            "sic", "category", F.lit("wording").alias("assigned_by"), F.lit(0).cast("timestamp").alias("assigned_at"))
        self.work_list = materialize(rt.build_work_list(
            self.enriched, t.source_profiles, labels.unionByName(guessed, allowMissingColumns=True)))


def series_frequency(clean: DataFrame) -> DataFrame:
    """One price frequency per (sic, spider), for preferring matching tables."""
    return clean.groupBy("sic", "spider").agg(F.max("price_frequency").alias("frequency"))


# ---- web sources -------------------------------------------------------------------------------

def web_batch_documents(members: DataFrame, snapshots: DataFrame, downloads: DataFrame) -> DataFrame:
    """(spider, batch_key, doc_key) of web batches: the latest download when
    the batch key is a downloaded report URL, else the latest good page
    (document-mode batches read downloads only)."""
    batches = members.where(F.col("channel") == "web").groupBy("spider", "batch_key").agg(
        F.max("content_mode").alias("content_mode"))
    files = dl.latest_download(downloads).select(
        "spider", F.col("url").alias("batch_key"),
        F.concat(F.lit("file:"), F.col("file_id").cast("string")).alias("doc_key"))
    file_docs = batches.join(files, ["spider", "batch_key"]).select("spider", "batch_key", "doc_key")
    pages = latest_snapshot(snapshots).select(
        "spider", "batch_key", F.concat(F.lit("page:"), F.col("snapshot_id").cast("string")).alias("doc_key"))
    page_docs = batches.where(F.col("content_mode") != "document").join(
        file_docs.select("spider", "batch_key"), ["spider", "batch_key"], "left_anti"
    ).join(pages, ["spider", "batch_key"]).select("spider", "batch_key", "doc_key")
    return file_docs.unionByName(page_docs)


def page_quotes(pages: DataFrame) -> DataFrame:
    """Quotes of saved pages (``snapshot_id, spider, html`` rows)."""
    return ex.row_quotes(ex.page_table_rows(pages))


def download_files(downloads: DataFrame) -> DataFrame:
    """Downloads as report files: ``doc_key, spider, kind, name, content``."""
    return downloads.select(
        F.concat(F.lit("file:"), F.col("file_id").cast("string")).alias("doc_key"), "spider",
        dl.kind_of(dl.extension("path")).alias("kind"), F.col("path").alias("name"), "content")


def attached_files(exported: DataFrame) -> DataFrame:
    """Kept attachments as report files, like ``download_files``."""
    kind = F.when(F.col("content_type") == ml.WORKBOOK_TYPE, "workbook").when(
        F.col("content_type") == "text/csv", "csv").when(F.col("content_type") == "application/pdf", "pdf").otherwise("text")
    return exported.select(_att_key().alias("doc_key"), "spider", kind.alias("kind"), F.col("filename").alias("name"), "content")


def file_lines(files: DataFrame, pdf_decoder: dl.Decoder) -> DataFrame:
    """Text of the text and PDF files (``doc_key, spider, content``)."""
    texts = files.where("kind = 'text'").select(
        "doc_key", "spider", F.make_valid_utf8(F.col("content").cast("string")).alias("content"))
    elements = dl.load_pdf_elements(files.where("kind = 'pdf'"), pdf_decoder).where("error is null")
    return texts.unionByName(elements.groupBy("doc_key", "spider").agg(F.array_join(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "text"))), lambda e: e["text"]), "\n").alias("content")))


def file_quotes(files: DataFrame, pdf_decoder: dl.Decoder = dl.simple_pdf_decoder) -> DataFrame:
    """Quotes of report files: every row of workbook sheets and CSV files, the
    lines of text files and PDFs."""
    return ex.table_quotes(ex.sheet_table_cells(dl.load_cells(files))).unionByName(
        ex.text_quotes(file_lines(files, pdf_decoder)))


def web_quotes(docs: DataFrame, snapshots: DataFrame, downloads: DataFrame,
               pdf_decoder: dl.Decoder = dl.simple_pdf_decoder) -> DataFrame:
    """Quotes of the chosen web documents only."""
    page_ids = docs.where(F.col("doc_key").startswith("page:")).select(
        F.substring_index("doc_key", ":", -1).cast("bigint").alias("snapshot_id")).distinct()
    pages = snapshots.where(F.col("status_code") == 200).join(page_ids, "snapshot_id", "left_semi")
    file_ids = docs.where(F.col("doc_key").startswith("file:")).select(
        F.substring_index("doc_key", ":", -1).cast("bigint").alias("file_id")).distinct()
    files = downloads.join(file_ids, "file_id", "left_semi")
    return page_quotes(pages).unionByName(file_quotes(download_files(files), pdf_decoder))


def web_source_extraction(t: Tables, base: Base | None = None,
                          pdf_decoder: dl.Decoder = dl.simple_pdf_decoder) -> DataFrame:
    """Per web series: the batch's document, the matched item and its latest
    quote (date, prices and one-number price)."""
    base = base or Base(t)
    clean, wl = base.clean, base.work_list
    members = wl.where(F.col("routed") & (F.col("channel") == "web"))
    docs = materialize(web_batch_documents(members, t.snapshots, t.downloads))
    quotes = materialize(web_quotes(docs, t.snapshots, t.downloads, pdf_decoder))
    specs = materialize(members.join(docs, ["spider", "batch_key"], "left").join(
        series_frequency(clean), ["sic", "spider"], "left"))
    return _extracted(specs, quotes)


def _extracted(specs: DataFrame, quotes: DataFrame) -> DataFrame:
    matches = ex.match_specifications(
        specs.select("sic", "spider", "batch_key", "doc_key", "specification", "frequency"), quotes)
    latest = ex.latest_quote(matches, quotes)
    if "file_name" not in specs.columns:
        specs = specs.withColumn("file_name", F.lit(None).cast("string"))
    return specs.select("sic", "spider", "batch_key", "doc_key", "file_name", "specification").join(
        latest.drop("doc_key"), ["sic", "spider", "batch_key"], "left"
    ).select("spider", "batch_key", "sic", "specification", "doc_key", "file_name", "item", "table_name", "score",
             "quote_date", "prices", "price")


# ---- mail sources --------------------------------------------------------------------------------

def _att_key() -> F.Column:
    return F.concat(F.lit("mail:"), F.col("message_id").cast("string"), F.lit(":"), F.col("att_pos").cast("string"))


def file_stem(c) -> F.Column:
    """A report file's name without extension and trailing date or number
    (``milling_report_20241222.xlsx`` gives ``milling_report``)."""
    base = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"\.[A-Za-z0-9]+$", "")
    return F.regexp_replace(base, r"[_-]?[0-9]+$", "")


def mail_batch_documents(members: DataFrame, exported: DataFrame, profiles: DataFrame) -> DataFrame:
    """Documents of mail series: a whole-source batch reads its first kept
    attachment; a file-name source offers every kept attachment, and
    matching later picks the file holding each series."""
    first = ml.first_attachment(exported, profiles).select("spider", _att_key().alias("doc_key"), F.col("filename").alias("file_name"))
    by_source = members.where(F.col("batch_key").isNotNull()).select("sic", "spider", "batch_key").join(first, "spider")
    by_file = members.where(F.col("batch_key").isNull()).select("sic", "spider").join(
        exported.select("spider", _att_key().alias("doc_key"), F.col("filename").alias("file_name"), file_stem("filename").alias("batch_key")), "spider")
    return by_source.unionByName(by_file)


def match_filenames(specs_by_file: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each series of a file-batched source gets the attachment whose items
    match it best (``HFCS`` read as high fructose corn syrup); its batch key
    is the file's stem.

    Of files that match a series equally well, the one that matches all series
    of the source best together is taken, then the first by stem and key."""
    m = ex.match_specifications(specs_by_file, quotes)
    # One row for each file.
    files = m.groupBy("spider", "doc_key").agg(F.round(F.sum("score"), 6).alias("evidence"))
    first = F.struct(-F.col("score"), -F.col("evidence"), "batch_key", "doc_key")
    return m.join(files, ["spider", "doc_key"]).groupBy("sic", "spider").agg(
        F.min_by(F.struct("batch_key", "doc_key", "item", "score"), first).alias("_f")
    ).select("sic", "spider", "_f.batch_key", "_f.doc_key", "_f.item", "_f.score")


def mail_source_extraction(t: Tables, base: Base | None = None,
                           pdf_decoder: dl.Decoder = dl.simple_pdf_decoder) -> DataFrame:
    """Per mail series: the attachment read, the matched item and its latest
    quote."""
    base = base or Base(t)
    clean, wl = base.clean, base.work_list
    members = wl.where(F.col("routed") & (F.col("channel") == "mail"))
    latest = materialize(ml.latest_source_message(ml.filter_messages(t.mail_archive, t.source_profiles)))
    exported = materialize(ml.export_attachments(t.mail_archive, latest))
    # A sheet whose date row was trimmed away is dated by the e-mail that carried it.
    sent = latest.select(F.col("message_id").cast("string").alias("_mid"), F.to_date("received_at").alias("_sent"))
    quotes = file_quotes(attached_files(exported), pdf_decoder).withColumn(
        "_mid", F.split("doc_key", ":").getItem(1)).join(sent, "_mid", "left")
    quotes = materialize(quotes.withColumn("quote_date", F.coalesce("quote_date", "_sent")).drop("_mid", "_sent"))
    docs = mail_batch_documents(members, exported, t.source_profiles)
    specs = materialize(members.select("sic", "spider", "specification", F.col("batch_key").alias("_bk")).join(
        docs, ["sic", "spider"], "left").join(series_frequency(clean), ["sic", "spider"], "left"))
    fixed = specs.where(F.col("_bk").isNotNull()).withColumn("batch_key", F.coalesce("batch_key", "_bk")).drop("_bk")
    by_file = specs.where(F.col("_bk").isNull()).drop("_bk")
    chosen = materialize(match_filenames(by_file, quotes).select("sic", "spider", "batch_key", "doc_key"))
    # A series that no file holds stays, without a document.
    found = by_file.join(chosen, ["sic", "spider", "batch_key", "doc_key"], "left_semi")
    missing = by_file.join(chosen, ["sic", "spider"], "left_anti").withColumns(
        {c: F.lit(None).cast("string") for c in ("batch_key", "doc_key", "file_name")}).distinct()
    return _extracted(fixed.unionByName(found).unionByName(missing), quotes)


# ---- whole run -----------------------------------------------------------------------------------

def all_extractions(t: Tables, base: Base | None = None,
                    pdf_decoder: dl.Decoder = dl.simple_pdf_decoder) -> DataFrame:
    """Web and mail extraction together.  They are independent chains of
    stage writes; built from two threads, their Spark jobs run side by side
    in one application."""
    base = base or Base(t)
    with ThreadPoolExecutor(max_workers=2) as pool:
        web = pool.submit(web_source_extraction, t, base, pdf_decoder)
        mail = pool.submit(mail_source_extraction, t, base, pdf_decoder)
        return web.result().unionByName(mail.result())


def commodity_price_audit(t: Tables, pdf_decoder: dl.Decoder = dl.simple_pdf_decoder, least_score: float = 0.0) -> DataFrame:
    """The ranked discrepancy report: every alert against the latest price
    and date published for its series, read from the collected documents.
    Items that score no more than ``least_score`` count as not published; at 0
    these are the ones that share no word with the series."""
    base = Base(t)
    clean = base.clean
    found = all_extractions(t, base, pdf_decoder).where(F.col("prices").isNotNull() & (F.col("score") > least_score))
    extracted = found.select(
        "sic", "price", F.col("quote_date").alias("price_date"),
        F.lit(None).cast("string").alias("price_date_raw"), "doc_key", "item",
    )
    report = rc.reconcile(clean, extracted, al.alerted_facts(clean, t.series_catalog), ids=("doc_key", "item"))
    return rc.rank_by_severity(report)


# ---- model requests ----------------------------------------------------------------------------------

def readable_texts(files: DataFrame, pdf_decoder: dl.Decoder) -> DataFrame:
    """Text of report files: all sheet rows as ``a | b | c`` lines, CSV and
    text files as decoded, PDFs as their element lines."""
    rows = dl.load_cells(files.where("kind = 'workbook'")).groupBy("doc_key", "spider", "sheet_pos", "row_no").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("col_no", "value"))), lambda c: c["value"]),
                     " | ").alias("line"))
    sheets = rows.groupBy("doc_key", "spider").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("sheet_pos", "row_no", "line"))),
                                 lambda r: r["line"]), "\n").alias("content"))
    as_text = files.withColumn("kind", F.when(F.col("kind") == "csv", "text").otherwise(F.col("kind")))
    return sheets.unionByName(file_lines(as_text, pdf_decoder))


def model_requests(t: Tables, pdf_decoder: dl.Decoder = dl.simple_pdf_decoder) -> DataFrame:
    """One request per document batch: its sorted series and its document's
    text (web pages, downloaded reports and mail attachments)."""
    wl = Base(t).work_list
    members = rt.batch_members(wl)

    web_docs = web_batch_documents(members.where(F.col("channel") == "web"), t.snapshots, t.downloads)
    read = web_docs.where(F.col("doc_key").startswith("page:")).select(
        F.substring_index("doc_key", ":", -1).cast("bigint").alias("snapshot_id")).distinct()
    page_text = pg.request_texts(t.snapshots.where("status_code = 200").join(read, "snapshot_id", "left_semi")).select(
        F.concat(F.lit("page:"), F.col("snapshot_id").cast("string")).alias("doc_key"), "content")
    files = t.downloads.join(web_docs.where(F.col("doc_key").startswith("file:")).select(
        F.substring_index("doc_key", ":", -1).cast("bigint").alias("file_id")), "file_id", "left_semi")
    file_text = readable_texts(download_files(files), pdf_decoder).select("doc_key", "content")
    web_texts = web_docs.join(page_text.unionByName(file_text), "doc_key").select("spider", "batch_key", "content")

    latest = ml.latest_source_message(ml.filter_messages(t.mail_archive, t.source_profiles))
    exported = materialize(ml.export_attachments(t.mail_archive, latest))
    texts = readable_texts(attached_files(exported), pdf_decoder)
    first = ml.first_attachment(exported, t.source_profiles).select("spider", _att_key().alias("doc_key"))
    source_texts = first.join(texts.select("doc_key", "content"), "doc_key").select(
        "spider", F.col("spider").alias("batch_key"), "content")
    file_texts = exported.select("spider", _att_key().alias("doc_key"), file_stem("filename").alias("batch_key")) \
        .join(texts.select("doc_key", "content"), "doc_key").select("spider", "batch_key", "content")

    mail_members = wl.where(F.col("routed") & (F.col("channel") == "mail"))
    quotes = materialize(file_quotes(attached_files(exported), pdf_decoder))
    by_file = mail_batch_documents(mail_members.where(F.col("batch_key").isNull()), exported, t.source_profiles) \
        .join(mail_members.select("sic", "spider", "specification"), ["sic", "spider"]) \
        .withColumn("frequency", F.lit(None).cast("string"))
    assigned = match_filenames(by_file, quotes).join(
        mail_members.select("sic", "spider", "specification"), ["sic", "spider"]) \
        .select("sic", "spider", "batch_key", "specification", F.lit(True).alias("routed"))
    batch_rows = members.select("sic", "spider", "batch_key", "specification", "routed").unionByName(assigned)
    documents = web_texts.unionByName(source_texts).unionByName(file_texts)
    return md.model_requests(md.request_series(batch_rows), documents)
