"""Series that a run could give no price, and why.

A run goes on whatever a single document does.  This job tells what went wrong:
each routed series without a published item, the document that it would have
been read from, what is wrong with that, and the last good document before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.operators import downloads as dl
from pricewatch.operators import mail as ml
from pricewatch.plans import audit
from pricewatch.session import materialize
from pricewatch.sources.tables import Tables

PLACE = ["kind", "spider", "place"]


def _id(doc_key) -> F.Column:
    """The number in ``page:7``, ``file:7`` or ``mail:7:0``."""
    return F.split(doc_key, ":").getItem(1).cast("bigint")


def _with_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.select("doc_key", F.lit(True).alias("has_quotes")).distinct()


def _kept_files(t: Tables, messages: DataFrame) -> DataFrame:
    """Attachments of ``messages`` (``spider``, ``message_id``) as report files."""
    return materialize(audit.attached_files(ml.export_attachments(t.mail_archive, messages)))


def _documents(t: Tables, members: DataFrame, pdf_decoder: dl.Decoder) -> tuple[DataFrame, DataFrame]:
    """The document that each batch reads (``kind``, ``spider``, ``place``,
    ``doc_key``, ``has_quotes``), and the attachments of the mail sources."""
    web = materialize(audit.web_batch_documents(members, t.snapshots, t.downloads))
    web_docs = web.join(_with_quotes(audit.web_quotes(web, t.snapshots, t.downloads, pdf_decoder)), "doc_key", "left").select(
        F.lit("web").alias("kind"), "spider", F.col("batch_key").alias("place"), "doc_key", F.coalesce("has_quotes", F.lit(False)).alias("has_quotes"))
    latest = ml.latest_source_message(ml.filter_messages(t.mail_archive, t.source_profiles))
    files = _kept_files(t, latest)
    read = files.drop("content").join(_with_quotes(audit.file_quotes(files, pdf_decoder)), "doc_key", "left")
    # A source that is read as a whole has its first file; the series of others are found in any file.
    first = F.min_by(F.struct("doc_key", "has_quotes"), F.struct("name", F.split("doc_key", ":").getItem(2).cast("int")))
    by_file = F.coalesce(F.max(F.col("batch_by") == "file_name"), F.lit(False))
    mail_docs = (read.join(t.source_profiles.select("spider", "batch_by"), "spider").groupBy("spider")
                 .agg(first.alias("first"), F.when(by_file, F.max("has_quotes")).alias("any_quotes"))
                 .select(F.lit("mail").alias("kind"), "spider", F.lit("").alias("place"), "first.doc_key",
                         F.coalesce("any_quotes", "first.has_quotes", F.lit(False)).alias("has_quotes")))
    return materialize(web_docs.unionByName(mail_docs)), files


def _good_documents(t: Tables, failed: DataFrame, pdf_decoder: dl.Decoder) -> DataFrame:
    """All other documents of the ``failed`` batches that have quotes:
    ``kind``, ``spider``, ``place``, ``doc_key`` and ``at``, their order in time."""
    places = failed.select(*PLACE, F.col("doc_key").alias("failed_key")).distinct()
    web, mail = F.lit("web").alias("kind"), F.lit("mail").alias("kind")

    def others(documents: DataFrame) -> DataFrame:
        same_type = F.col("failed_key").isNull() | (F.substring_index("failed_key", ":", 1) == F.substring_index("doc_key", ":", 1))
        other = F.col("failed_key").isNull() | (_id("failed_key") != _id("doc_key"))
        return documents.join(places, PLACE).where(same_type & other).drop("failed_key")

    pages = others(t.snapshots.where("status_code = 200").select(
        web, "spider", F.col("batch_key").alias("place"), F.concat(F.lit("page:"), "snapshot_id").alias("doc_key"), F.col("fetched_at").alias("at")))
    files = others(t.downloads.select(
        web, "spider", F.col("url").alias("place"), F.concat(F.lit("file:"), "file_id").alias("doc_key"), F.col("fetched_at").alias("at")))
    documents = materialize(pages.unionByName(files).distinct())
    quotes = audit.web_quotes(documents, t.snapshots, t.downloads, pdf_decoder)

    sources = failed.where("kind = 'mail'").select("spider").distinct()
    messages = materialize(ml.filter_messages(t.mail_archive, t.source_profiles.join(sources, "spider", "left_semi")))
    attached = _kept_files(t, messages)
    letters = others(attached.select(mail, "spider", F.lit("").alias("place"), "doc_key", F.lit(None).cast("timestamp").alias("at")))
    mail_quotes = _with_quotes(audit.file_quotes(attached.dropDuplicates(["doc_key"]), pdf_decoder))
    return (documents.join(_with_quotes(quotes), "doc_key", "left_semi")
            .unionByName(letters.join(mail_quotes, "doc_key", "left_semi")))


def extraction_failures(t: Tables, pdf_decoder: dl.Decoder = dl.simple_pdf_decoder) -> DataFrame:
    """One row per routed series without a published item.

    ``reason`` is the first that holds: ``no wording``, ``no document``,
    ``unsupported type``, ``unreadable`` or ``no quotes``.  ``doc_id`` is the
    document it was to be read from; ``fallback_id`` the newest earlier one of
    the same batch, file or mail source that has quotes."""
    members = audit.Base(t).work_list.where("routed")
    by_mail = F.col("channel") == "mail"
    series = members.select("sic", "spider", F.col("specification").isNull().alias("unnamed"), F.when(by_mail, "mail").otherwise("web").alias("kind"),
                            F.when(by_mail, "").otherwise(F.col("batch_key")).alias("place"))
    documents, files = _documents(t, members, pdf_decoder)
    failed = materialize(series.join(documents, PLACE, "left").where("unnamed or not coalesce(has_quotes, false)"))

    keys = failed.where("not unnamed and doc_key is not null").select("doc_key").distinct()
    downloads = audit.download_files(t.downloads)
    broken = downloads.unionByName(files).dropDuplicates(["doc_key"]).join(keys, "doc_key", "left_semi")
    errors = dl.unreadable_files(broken, pdf_decoder)
    unsupported = downloads.where("kind = 'unsupported'").select("doc_key", F.lit(True).alias("unsupported"))
    good = _good_documents(t, failed.where("not unnamed"), pdf_decoder).groupBy(*PLACE).agg(
        F.max(F.struct("at", _id("doc_key").alias("id")))["id"].alias("fallback_id"))

    reason = (F.when(F.col("unnamed"), "no wording").when(F.col("doc_key").isNull(), "no document")
              .when(F.col("unsupported"), "unsupported type").when(F.col("error").isNotNull(), "unreadable").otherwise("no quotes"))
    return (failed.join(unsupported, "doc_key", "left").join(errors, "doc_key", "left").join(good, PLACE, "left")
            .select("sic", "spider", reason.alias("reason"), F.when(~F.col("unnamed"), _id("doc_key")).alias("doc_id"),
                    F.when(~F.col("unnamed"), F.col("fallback_id")).alias("fallback_id"), F.when(~F.col("unnamed"), F.col("error")).alias("error")))
