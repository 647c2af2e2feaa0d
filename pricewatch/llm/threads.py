"""Rebuilding conversations from messages that quote each other.

Lines that begin with ``>`` are quotes; the number of signs is their level.
Consecutive lines of one level are a passage.  Three things are normalised,
hashed and joined to the latest earlier message that wrote the same: a passage
together with the next deeper one, which it answers, a passage alone, and each
line, since replies often quote only a part.  Each match counts for its message
by its kind, divided by the number of messages that wrote it, so greetings say
little.  The message for which most is found, at the lowest level that links at
all, is the one that a reply answers.  Linked messages form a conversation,
given without the quotes.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.llm.graph import forest_roots
from pricewatch.session import materialize, prepare_python

# "On Monday, A wrote:" above a quote, in some languages.
ATTRIBUTION = re.compile("^.{0,200}\\b(wrote|schrieb|écrit|escribió)\\b.{0,80}:\\s*$")
QUOTE_SIGNS = re.compile("[> \\t]*>[ \\t]?")
# Messages within which one hash is searched together.
BUCKET_MESSAGES = 50_000
# What a match counts if only one message wrote it, by kind.
LINE, PASSAGE, ANSWER = 1 << 32, 1 << 33, 1 << 34


def split_lines(text: str) -> list[tuple[int, str]]:
    """Level and words of each line; lines that announce a quote are left out."""
    out = []
    for line in re.split("\r\n|\r|\n", text):
        signs = QUOTE_SIGNS.match(line)
        words = line[signs.end():] if signs else line
        if not ATTRIBUTION.match(words):
            out.append((signs[0].count(">") if signs else 0, words))
    return out


def passage_keys(lines: list[tuple[int, str]]) -> set[tuple[int, int, int]]:
    """(level, what a match counts, hash) of all lines and passages."""
    passages: list[tuple[int, list[str]]] = []
    for level, words in lines:
        words = re.sub(r"[\W_]+", " ", words.lower()).strip()
        if words:
            if not passages or passages[-1][0] != level:
                passages.append((level, []))
            passages[-1][1].append(words)

    def key(level: int, counts: int, text: str) -> tuple[int, int, int]:
        digest = hashlib.blake2b(f"{counts} {text}".encode("utf-8", "replace"), digest_size=8).digest()
        return level, counts, int.from_bytes(digest, "little", signed=True)

    found = {key(level, LINE, line) for level, part in passages for line in part}
    found |= {key(level, PASSAGE, "\n".join(part)) for level, part in passages}
    return found | {key(level, ANSWER, "\n".join([*part, ">", *below])) for (level, part), (deeper, below) in zip(passages, passages[1:])
                    if deeper == level + 1}


def _parse(batches):
    for batch in batches:
        texts, keys = [], []
        for text in batch.column("text").to_pylist():
            lines = split_lines(text or "")
            own = "\n".join(words for level, words in lines if level == 0).strip(" \t\n\v\f\r")
            texts.append(None if text is None else own)
            keys.append([{"level": a, "counts": b, "hash": c} for a, b, c in passage_keys(lines)])
        kind = pa.list_(pa.struct([("level", pa.int32()), ("counts", pa.int64()), ("hash", pa.int64())]))
        yield pa.record_batch({"message_id": batch.column("message_id"), "sent_at": batch.column("sent_at"),
                               "text": pa.array(texts, pa.string()), "keys": pa.array(keys, kind)})


def _latest_before(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """``quotes`` with ``original``, the latest earlier message among
    ``originals`` with the same ``hash``, and ``writers``, how many have it.

    Messages are searched in buckets of time, and each bucket is told the
    last match before it, so a very common line isn't one task's work.
    """
    span = originals.agg(F.min("sent_at").alias("low"), F.max("sent_at").alias("high"), F.approx_count_distinct("message_id").alias("n")).first()
    width = max(1, (span.high - span.low) * BUCKET_MESSAGES // max(span.n, BUCKET_MESSAGES) + 1) if span.n else 1
    bucket = F.floor(F.col("sent_at") / width).alias("bucket")
    message = F.struct("sent_at", "message_id")
    last = originals.groupBy("hash", bucket).agg(F.max(message).alias("last"), F.count("*").alias("n"))
    events = (quotes.select("hash", "sent_at", "message_id", "level", "counts", F.lit(None).cast(last.schema["last"].dataType).alias("wrote"))
              .unionByName(originals.select("hash", "sent_at", "message_id", message.alias("wrote")), allowMissingColumns=True))
    # At one time, quotes come before originals: nobody quotes what isn't sent.
    in_bucket = Window.partitionBy("hash", "bucket").orderBy("sent_at", F.col("level").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = (events.withColumn("bucket", bucket).withColumn("here", F.last("wrote", ignorenulls=True).over(in_bucket))
             .where("level is not null"))
    before = Window.partitionBy("hash").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (found.select("hash", "bucket").distinct().join(last, ["hash", "bucket"], "full")
               .select("hash", "bucket", F.last("last", ignorenulls=True).over(before).alias("carried"),
                       F.sum("n").over(Window.partitionBy("hash")).alias("writers")))
    return found.join(carried, ["hash", "bucket"]).select(
        "message_id", "sent_at", "level", "counts", "writers", F.coalesce("here", "carried").alias("original")).where("original is not null")


def link_conversations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (``message_id`` long, ``sent_at`` long,
    ``text``): one row per message with ``conversation_id``, the id of its
    first message, ``parent_id``, the message that it answers (null: none),
    ``sent_at`` and ``text`` without quotes; other columns are dropped.

    In the order of ``sent_at`` a conversation has each reply after what it
    answers.  Messages that nothing links are conversations of one.  Rows
    without id or time can't be quoted and answer nothing.  Of messages that
    count alike for a reply, it answers the latest, then the one of largest id;
    messages of one time don't answer each other.  A null text stays null;
    repeated rows are linked alike.
    """
    prepare_python(messages.sparkSession)
    parsed = materialize(messages.select(F.col("message_id").cast("long"), F.col("sent_at").cast("long"), "text").mapInArrow(
        _parse, "message_id long, sent_at long, text string, keys array<struct<level: int, counts: long, hash: long>>"))
    each = (parsed.where("message_id is not null and sent_at is not null")
            .select("message_id", "sent_at", F.explode("keys").alias("key")).select("message_id", "sent_at", "key.*").distinct())
    linked = _latest_before(each.where("level > 0"), each.where("level = 0").drop("level", "counts"))
    votes = linked.groupBy("message_id", "sent_at", "level", "original").agg(F.sum(F.expr("counts div writers")).alias("votes"))
    parents = materialize(votes.groupBy("message_id", "sent_at").agg(
        F.max_by("original", F.struct(-F.col("level"), "votes", "original")).alias("parent")))
    roots = forest_roots(parents.select(F.struct("sent_at", "message_id").alias("node"), "parent"))
    return (parsed.drop("keys")
            .join(parents.select("message_id", "sent_at", F.col("parent.message_id").alias("parent_id")), ["message_id", "sent_at"], "left")
            .join(roots.select("node.*", F.col("root.message_id").alias("root")), ["message_id", "sent_at"], "left")
            .select(F.coalesce("root", "message_id").alias("conversation_id"), "message_id", "parent_id", "sent_at", "text"))
