"""Table-level jobs: each takes a SparkSession and the folder holding the
audit's Parquet tables and returns a lazy DataFrame.

These are the runnable entry points of the library.  Each one states what it
computes; the operators they chain live in :mod:`pricewatch.operators`.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.operators import alerts as al
from pricewatch.operators import answers as an
from pricewatch.operators import reconcile as rc
from pricewatch.operators import routing as rt
from pricewatch.operators import categorize as cz
from pricewatch.operators import downloads as dl
from pricewatch.operators import elements as el
from pricewatch.operators import model as md
from pricewatch.operators import mail as ml
from pricewatch.operators import pages as pg
from pricewatch.operators import snapshots as sn
from pricewatch.operators import tokens as tk
from pricewatch.plans import archive, audit, failures
from pricewatch.session import broadcast_small, checkpoint_dir, materialize
from pricewatch.sources.tables import Tables
from pricewatch.streaming import incremental as st


# ---- alerts and enrichment -------------------------------------------------

def clean_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert list as trimmed, typed, distinct rows."""
    return al.clean_alerts(Tables(spark, root).alerts)


def enrich_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerted series with catalog facts and the publisher's latest wording."""
    t = Tables(spark, root)
    return al.enrich_alerts(al.clean_alerts(t.alerts), t.series_catalog, t.scrape_matchings)


def unrouted_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts the audit cannot check, with the first reason why."""
    t = Tables(spark, root)
    return al.unrouted_alerts(al.clean_alerts(t.alerts), t.series_catalog, t.source_profiles)


# ---- routing and batching --------------------------------------------------

def _work_list(spark: SparkSession, root: str, keep_batch_by: bool = False) -> DataFrame:
    t = Tables(spark, root)
    enriched = al.enrich_alerts(al.clean_alerts(t.alerts), t.series_catalog, t.scrape_matchings)
    return rt.build_work_list(enriched, t.source_profiles, t.category_assignments, keep_batch_by)


def build_work_list(spark: SparkSession, root: str) -> DataFrame:
    """Non-bundle series routed to their source recipe, with batch keys."""
    return _work_list(spark, root)


def batch_specs(spark: SparkSession, root: str) -> DataFrame:
    """One row per document batch with its sorted series."""
    return rt.batch_specs(_work_list(spark, root))


def attach_category_labels(spark: SparkSession, root: str) -> DataFrame:
    """Series of category-batched sources with their latest label."""
    return rt.attach_category_labels(_work_list(spark, root, True), Tables(spark, root).category_assignments)


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per category-batched source, labelled versus requested series."""
    return rt.label_coverage(_work_list(spark, root, True), Tables(spark, root).category_assignments)


def pair_batches_with_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each web batch with the latest good saved page it is read from."""
    return sn.pair_batches_with_snapshots(rt.batch_sizes(_work_list(spark, root)), Tables(spark, root).snapshots)


# ---- model answers ---------------------------------------------------------

def _checked(spark: SparkSession, root: str) -> DataFrame:
    return an.checked_responses(Tables(spark, root).model_responses)


def validate_model_items(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per item of every accepted model answer."""
    return an.explode_items(_checked(spark, root))


def quarantined_responses(spark: SparkSession, root: str) -> DataFrame:
    """Rejected model answers with the reason they were rejected."""
    return an.rejected_responses(_checked(spark, root))


def resume_pending_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches that still need a model request after a stop."""
    return an.resume_pending_batches(rt.batch_sizes(_work_list(spark, root)), _checked(spark, root))


def retry_failed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Attempts each batch took until its first accepted answer."""
    return an.retry_failed_batches(_checked(spark, root))


def answer_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, requested series covered by its current answer."""
    wl = _work_list(spark, root)
    return an.answer_coverage(rt.batch_members(wl), rt.batch_sizes(wl), _checked(spark, root))


# ---- reconciliation --------------------------------------------------------

def reconcile_report(spark: SparkSession, root: str) -> DataFrame:
    """The discrepancy report from the stored answers: every alert against
    the current answer items of every batch, ranked by severity."""
    t = Tables(spark, root)
    clean = al.clean_alerts(t.alerts)
    extracted = an.current_items(an.checked_responses(t.model_responses))
    return rc.reconcile(clean, extracted, al.alerted_facts(clean, t.series_catalog))


def status_summary_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Report rows and series per source and status."""
    return rc.status_summary_by_source(reconcile_report(spark, root))


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per alerted source, how much work survives each stage of the audit."""
    t = Tables(spark, root)
    clean = al.clean_alerts(t.alerts)
    enriched = al.enrich_alerts(clean, t.series_catalog, t.scrape_matchings)
    wl = rt.build_work_list(enriched, t.source_profiles, t.category_assignments)
    batches = rt.batch_sizes(wl)
    paired = sn.pair_batches_with_snapshots(batches, t.snapshots)
    state = an.batch_answer_state(an.checked_responses(t.model_responses))
    answered = batches.join(state.where(F.col("answered")), ["spider", "batch_key"], "left_semi")
    return rc.source_coverage(clean, enriched, wl, batches, paired, answered)


# ---- saved pages -----------------------------------------------------------

def _pages(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t.snapshots, t.source_profiles


def flatten_markup(spark: SparkSession, root: str) -> DataFrame:
    """Every saved page as one line of text with references decoded."""
    return pg.flatten_markup(Tables(spark, root).snapshots)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of the pages of sources read as page text."""
    return pg.page_text(*_pages(spark, root))


def first_table_text(spark: SparkSession, root: str) -> DataFrame:
    """Text of the first table of pages of first-table sources."""
    return pg.first_table_text(*_pages(spark, root))


def all_tables_text(spark: SparkSession, root: str) -> DataFrame:
    """Text of all tables of pages of all-tables sources."""
    return pg.all_tables_text(*_pages(spark, root))


def report_date(spark: SparkSession, root: str) -> DataFrame:
    """Publication date of report pages."""
    return pg.report_date(*_pages(spark, root))


def named_table_records(spark: SparkSession, root: str) -> DataFrame:
    """Long cell table of report pages' named tables."""
    return pg.named_table_records(*_pages(spark, root))


def select_prices(spark: SparkSession, root: str) -> DataFrame:
    """Published prices of each report table row by price-column priority."""
    return pg.select_prices(pg.named_table_records(*_pages(spark, root)))


def cap_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Table rows kept when long tables are cut to 25 + 5 rows."""
    return pg.cap_table_rows(*_pages(spark, root))


def prune_html(spark: SparkSession, root: str) -> DataFrame:
    """Pages with noise elements removed, re-serialised."""
    return pg.prune_html(*_pages(spark, root))


def page_skeleton(spark: SparkSession, root: str) -> DataFrame:
    """Small markup skeletons of pages for element search."""
    return pg.page_skeleton(*_pages(spark, root))


def clean_page_content(spark: SparkSession, root: str) -> DataFrame:
    """Pages reduced by their source's full recipe."""
    return pg.clean_page_content(*_pages(spark, root))


# ---- downloaded report files -----------------------------------------------

def dispatch_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each downloaded file is read, from its extension."""
    return dl.dispatch_documents(Tables(spark, root).downloads)


def latest_download(spark: SparkSession, root: str) -> DataFrame:
    """The current file of each report URL."""
    return dl.latest_download(Tables(spark, root).downloads)


def load_text_documents(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded text reports as documents."""
    return dl.load_text_documents(Tables(spark, root).downloads)


def normalize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text reports tidied to their non-blank stripped lines."""
    return dl.normalize_lines(dl.load_text_documents(Tables(spark, root).downloads))


def head_tail_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text reports shortened to their first two lines and last line."""
    return dl.head_tail_lines(normalize_lines(spark, root))


def pdf_documents(spark: SparkSession, root: str) -> DataFrame:
    """PDF reports from downloads and from kept mail attachments."""
    t = Tables(spark, root)
    files = dl.pdf_files(t.downloads)
    att = ml.kept_attachment_files(t.mail_archive, t.source_profiles).where(
        F.col("content_type") == "application/pdf"
    ).select(
        F.concat(F.lit("mail:"), F.col("message_id").cast("string"), F.lit(":"), F.col("att_pos").cast("string")).alias("doc_key"),
        "spider", "content",
    )
    return files.unionByName(att)


def load_pdf_elements(spark: SparkSession, root: str, pdf_decoder: dl.Decoder = dl.simple_pdf_decoder) -> DataFrame:
    """Ordered text elements of every PDF report.  The built-in decoder reads
    uncompressed text; here and below, callers can pass their own."""
    return dl.load_pdf_elements(pdf_documents(spark, root), pdf_decoder)


def concat_elements(spark: SparkSession, root: str) -> DataFrame:
    """Each PDF report's elements joined in order into one content string."""
    return dl.concat_elements(load_pdf_elements(spark, root))


def chunk_by_title(spark: SparkSession, root: str) -> DataFrame:
    """PDF report elements grouped into title-led chunks under size limits."""
    return dl.chunk_by_title(load_pdf_elements(spark, root))


# ---- archived mail ----------------------------------------------------------

def _latest_messages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ml.latest_source_message(ml.filter_messages(t.mail_archive, t.source_profiles))


def scan_messages(spark: SparkSession, root: str) -> DataFrame:
    """Headers and part counts of every archived message."""
    return ml.scan_messages(Tables(spark, root).mail_archive)


def filter_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that mention each mail source's keyword."""
    t = Tables(spark, root)
    return ml.filter_messages(t.mail_archive, t.source_profiles).select("spider", "message_id", "received_at")


def latest_source_message(spark: SparkSession, root: str) -> DataFrame:
    """Each mail source's newest matching message in mailbox order."""
    return _latest_messages(spark, root)


def message_body(spark: SparkSession, root: str) -> DataFrame:
    """Plain-text body of each source's latest message."""
    return ml.message_body(Tables(spark, root).mail_archive, _latest_messages(spark, root))


def verification_code(spark: SparkSession, root: str) -> DataFrame:
    """Sign-in code from the latest sign-in mail of each web source."""
    t = Tables(spark, root)
    return ml.verification_code(ml.message_body(t.mail_archive, _latest_messages(spark, root)), t.source_profiles)


def explode_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Every attachment of every archived message, decoded."""
    return ml.explode_attachments(Tables(spark, root).mail_archive)


def _exported(spark: SparkSession, root: str) -> DataFrame:
    return ml.export_attachments(Tables(spark, root).mail_archive, _latest_messages(spark, root))


def export_attachments(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Usable attachments of each mail source's latest message, stored for
    reading in the new folder ``store``, partitioned by source: workbooks as
    their trimmed sheet cells, other files as bytes.  Without ``store`` they go
    to a new folder under the session's checkpoint folder."""
    exported = materialize(_exported(spark, root))
    cells = ml.trim_workbook_sheets(ml.load_workbook_cells(exported), Tables(spark, root).source_profiles)
    ml.write_attachments(exported, cells, store or f"{checkpoint_dir(spark).rstrip('/')}/pricewatch-attachments/{uuid.uuid4().hex}")
    return exported.drop("content")


def first_attachment(spark: SparkSession, root: str) -> DataFrame:
    """The one attachment read for each mail source batched as a whole."""
    return ml.first_attachment(_exported(spark, root), Tables(spark, root).source_profiles)


def load_workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every valued cell of the kept workbook attachments."""
    return ml.load_workbook_cells(_exported(spark, root))


def trim_workbook_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Kept workbook sheets shrunk by their source's sheet rule."""
    return ml.trim_workbook_sheets(load_workbook_cells(spark, root), Tables(spark, root).source_profiles)


def load_csv_records(spark: SparkSession, root: str) -> DataFrame:
    """Kept CSV attachments as one labelled text record per data row."""
    return ml.load_csv_records(_exported(spark, root))


# ---- streaming ----------------------------------------------------------------
# Each runs its stream over the table's landing folder until all input
# present is processed (resuming from its checkpoint), then returns the
# current result.

def stream_latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Latest good page per source batch, kept current as pages stream in."""
    checkpoint, output = st.locations(spark, "latest_snapshots", root)
    st.run_to_end(st.latest_snapshots_stream(st.read_stream(spark, root, "snapshots"), checkpoint, output))
    return st.read_latest(spark, output, st.SNAPSHOT_SCHEMA)


def stream_validated_items(spark: SparkSession, root: str) -> DataFrame:
    """Validated answer items, written as answers stream in (rejects go to
    quarantine)."""
    checkpoint, output = st.locations(spark, "validated_items", root)
    st.run_to_end(st.validated_items_stream(st.read_stream(spark, root, "model_responses"), checkpoint, output))
    return st.read_all_versions(spark, f"{output}/items", st.ITEM_SCHEMA)


def stream_quarantined_responses(spark: SparkSession, root: str) -> DataFrame:
    """Rejected answers quarantined by the validation stream."""
    checkpoint, output = st.locations(spark, "validated_items", root)
    st.run_to_end(st.validated_items_stream(st.read_stream(spark, root, "model_responses"), checkpoint, output))
    return st.read_all_versions(spark, f"{output}/quarantine", st.REJECT_SCHEMA)


def stream_latest_answers(spark: SparkSession, root: str) -> DataFrame:
    """Current extracted price and date per series as answers stream in."""
    checkpoint, output = st.locations(spark, "latest_answers", root)
    st.run_to_end(st.latest_answers_stream(st.read_stream(spark, root, "model_responses"), checkpoint, output))
    return st.read_latest(spark, output, st.ANSWER_SCHEMA)


def stream_source_messages(spark: SparkSession, root: str) -> DataFrame:
    """Newest matching message per mail source as mail is archived."""
    checkpoint, output = st.locations(spark, "source_messages", root)
    profiles = Tables(spark, root).source_profiles
    st.run_to_end(st.source_messages_stream(st.read_stream(spark, root, "mail_archive"), profiles,
                                            checkpoint, output))
    return st.read_latest(spark, output, st.MESSAGE_SCHEMA)


def stream_reconcile_report(spark: SparkSession, root: str) -> DataFrame:
    """The discrepancy report, re-emitted as model answers stream in."""
    t = Tables(spark, root)
    clean = al.clean_alerts(t.alerts)
    facts = al.alerted_facts(clean, t.series_catalog)
    checkpoint, output = st.locations(spark, "reconcile_report", root)
    st.run_to_end(st.reconcile_report_stream(st.read_stream(spark, root, "model_responses"), clean, facts,
                                             checkpoint, output))
    return st.read_latest(spark, f"{output}/report", st.REPORT_SCHEMA)


# ---- extraction and the whole run ---------------------------------------------------

def table_quotes(spark: SparkSession, root: str,
                 pdf_decoder: dl.Decoder = dl.simple_pdf_decoder) -> DataFrame:
    """Item, date and price fields of every tabulated document: good pages
    of web sources, text and PDF downloads, and kept mail attachments."""
    t = Tables(spark, root)
    web = t.source_profiles.where(pg.web_modes()).select("spider")
    pages = t.snapshots.where(F.col("status_code") == 200).join(broadcast_small(web), "spider", "left_semi")
    page_q = audit.page_quotes(pages)
    file_q = audit.file_quotes(audit.download_files(t.downloads), pdf_decoder)
    latest = ml.latest_source_message(ml.filter_messages(t.mail_archive, t.source_profiles))
    mail_q = audit.file_quotes(audit.attached_files(ml.export_attachments(t.mail_archive, latest)), pdf_decoder)
    return page_q.unionByName(file_q).unionByName(mail_q)


def web_source_extraction(spark: SparkSession, root: str,
                          pdf_decoder: dl.Decoder = dl.simple_pdf_decoder) -> DataFrame:
    """Latest published price and date of every web series, read from its
    batch's saved page or downloaded report."""
    return audit.web_source_extraction(Tables(spark, root), pdf_decoder=pdf_decoder)


def mail_source_extraction(spark: SparkSession, root: str,
                           pdf_decoder: dl.Decoder = dl.simple_pdf_decoder) -> DataFrame:
    """Latest published price and date of every mail series, read from its
    source's latest report e-mail."""
    return audit.mail_source_extraction(Tables(spark, root), pdf_decoder=pdf_decoder)


def match_specifications(spark: SparkSession, root: str) -> DataFrame:
    """The closest published item of every series in its batch's document."""
    return audit.all_extractions(Tables(spark, root)).select(
        "spider", "batch_key", "sic", "specification", "doc_key", "item", "table_name", "score")


def latest_quote(spark: SparkSession, root: str) -> DataFrame:
    """Most recent quote date and price of every matched series."""
    return audit.all_extractions(Tables(spark, root)).where(
        F.col("item").isNotNull()).select("spider", "batch_key", "sic", "item", "quote_date", "prices", "price")


def match_filenames(spark: SparkSession, root: str) -> DataFrame:
    """The attachment file holding each series of file-batched mail sources."""
    t = Tables(spark, root)
    return audit.mail_source_extraction(t).join(
        broadcast_small(t.source_profiles.where(F.col("batch_by") == "file_name").select("spider")), "spider",
        "left_semi").select("sic", "spider", "file_name", F.col("batch_key").alias("file_stem"), "doc_key", "item", "score")


def commodity_price_audit(spark: SparkSession, root: str, pdf_decoder: dl.Decoder = dl.simple_pdf_decoder,
                          least_score: float = 0.0) -> DataFrame:
    """The whole run: the ranked discrepancy report of stored versus latest
    published prices, from the alert list and the collected documents.  Only
    items that match their series better than ``least_score`` (0 to 1) count."""
    return audit.commodity_price_audit(Tables(spark, root), pdf_decoder, least_score)


def extraction_failures(spark: SparkSession, root: str,
                        pdf_decoder: dl.Decoder = dl.simple_pdf_decoder) -> DataFrame:
    """Series that got no price because their document is missing, broken or
    empty, with the last good document to fall back on."""
    return failures.extraction_failures(Tables(spark, root), pdf_decoder)


def categorize_specs(spark: SparkSession, root: str) -> DataFrame:
    """A guide category for every series of category-batched sources,
    learned from past labels under the guide's rules."""
    t = Tables(spark, root)
    clean = al.clean_alerts(t.alerts)
    enriched = al.enrich_alerts(clean, t.series_catalog, t.scrape_matchings)
    wl = rt.build_work_list(enriched, t.source_profiles, t.category_assignments, keep_batch_by=True)
    return cz.categorize(cz.category_series(wl, enriched), t.category_assignments, t.guide_categories,
                         wordings=cz.catalog_wordings(t.series_catalog))


# ---- element search and token budgets ---------------------------------------------------

def _good_pages(t: Tables) -> DataFrame:
    web = t.source_profiles.where(pg.web_modes()).select("spider")
    return t.snapshots.where(F.col("status_code") == 200).join(broadcast_small(web), "spider", "left_semi")


def locate_elements(spark: SparkSession, root: str) -> DataFrame:
    """Candidate paths of described elements (sign-in fields, buttons, the
    report-date link) on every good saved page."""
    t = Tables(spark, root)
    pages = _good_pages(t)
    return el.locate_elements(el.page_elements(pages), pages, el.targets(spark))


def fuzzy_best_match(spark: SparkSession, root: str) -> DataFrame:
    """Best element per page and target, with ordered fallbacks."""
    return el.fuzzy_best_match(locate_elements(spark, root))


def _token_docs(t: Tables) -> DataFrame:
    """Documents sent to a model, copies too: page markup of good pages and text reports."""
    pages = _good_pages(t).select(
        F.concat(F.lit("page:"), F.col("snapshot_id").cast("string")).alias("doc_key"), "spider",
        F.regexp_replace("html", r"\r\n?", "\n").alias("content"))
    files = dl.load_text_documents(t.downloads).select(
        F.concat(F.lit("file:"), F.col("file_id").cast("string")).alias("doc_key"), "spider", "content")
    return pages.unionByName(files)


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Model tokens per document and per line of saved pages and text
    reports."""
    return tk.count_tokens(_token_docs(Tables(spark, root)), copies=True)


def chunk_by_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Saved pages' markup packed into chunks of at most 5,800 tokens."""
    return tk.chunk_by_tokens(_token_docs(Tables(spark, root)).where(F.col("doc_key").startswith("page:")), copies=True)


def model_extract(spark: SparkSession, root: str, model=None, store: str | None = None,
                  pdf_decoder: dl.Decoder = dl.simple_pdf_decoder, slice_requests: int = md.SLICE_REQUESTS) -> DataFrame:
    """Answers of an extraction model for every document batch, stored one
    per batch.  Answers are stored after every ``slice_requests`` requests, and
    batches already answered in the store are not requested again, so a stopped
    run goes on where it was.  Without a ``model`` the built-in line reader answers; without a
    ``store`` answers go under the session's checkpoint folder."""
    t = Tables(spark, root)
    if store is None:
        key = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
        store = f"{checkpoint_dir(spark).rstrip('/')}/pricewatch-model/{key}/responses"
    requests = md.pending_requests(audit.model_requests(t, pdf_decoder), _read_store(spark, store))
    md.answer_in_slices(requests, store, model or md.line_reader_model, slice_requests)
    return _read_store(spark, store)


def _read_store(spark: SparkSession, path: str):
    try:
        return spark.read.schema(md.RESPONSE_SCHEMA).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# ---- the archive of documents ----------------------------------------------

def verify_stored_answers(spark: SparkSession, root: str) -> DataFrame:
    """How many prices of each model answer stand on the page it was asked about."""
    t = Tables(spark, root)
    return archive.verify_stored_answers(t.model_responses, t.snapshots)


def refresh_outdated_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answered batches whose page has since published different quotes."""
    t = Tables(spark, root)
    return archive.refresh_outdated_answers(pair_batches_with_snapshots(spark, root), t.model_responses, t.snapshots)


def series_price_history(spark: SparkSession, root: str,
                         pdf_decoder: dl.Decoder = dl.simple_pdf_decoder) -> DataFrame:
    """Every published price of each series, from all archived documents."""
    t = Tables(spark, root)
    return archive.series_price_history(_work_list(spark, root), t.source_profiles, t.snapshots, t.downloads,
                                        t.mail_archive, pdf_decoder)
