"""Deleting passages that stand in an earlier document.

A word goes if it lies in ``run_words`` consecutive words (a window) that an
earlier document has too, wherever the passage begins and ends.

1. Winnowing: every run of ``seed_words`` words is hashed.  The smallest hash
   in a window is its mark, so equal windows have equal marks.  A mark covers
   some dozen windows, and its surroundings are all words of these.
2. Marks are counted.  Those that occur once can't be in a repeated window.
   If a mark has the same surroundings everywhere, it stands for all its
   windows; otherwise each of its windows is looked up by its own hash.
3. The first document of each such key keeps the words, all later ones lose
   them.  No pairs of documents are formed, however many share a passage.

Which marks repeat is told to executors as one bit for each hash, of limited
number.  Hashes that share a bit cost some look-ups, but change no result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.words import Words, hash_words, mix, slice_hashes
from pricewatch.session import materialize, prepare_python

# Bits for repeated marks: so many for each, and at most.
BITS_PER_MARK, MOST_BITS = 16, 1 << 30
# Bits in one value of Spark's bitmap_construct_agg.
BITMAP = 1 << 15


def window_starts(words: Words, run_words: int) -> np.ndarray:
    """First words of all windows that lie in one text."""
    start = np.arange(max(0, len(words.hashes) - run_words + 1))
    return start[start + run_words <= words.first[np.searchsorted(words.first, start, "right")]]


def window_marks(words: Words, start: np.ndarray, seed_words: int, run_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all seeds, and which of them is the mark of each window."""
    if not len(start):
        return np.zeros(0, np.uint64), start
    first = np.arange(len(words.hashes) - seed_words + 1)
    seeds = slice_hashes(words.hashes, first, first + seed_words)

    def smaller(a, b):
        return np.where(seeds[b] < seeds[a], b, a)

    # Smallest of 1, 2, 4, ... seeds; two such stretches cover a window.
    width, size, at = run_words - seed_words + 1, 1, first
    while 2 * size <= width:
        at, size = smaller(at[:-size], at[size:]), 2 * size
    return seeds, smaller(at[start], at[start + width - size])


def surroundings(words: Words, marks: np.ndarray, seed_words: int, run_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word, and word after the last, of all windows that hold a mark."""
    text = np.searchsorted(words.first, marks, "right") - 1
    return np.maximum(words.first[text], marks - run_words + seed_words), np.minimum(words.first[text + 1], marks + run_words)


def _marks(batches, seed_words: int, run_words: int):
    for batch in batches:
        words = hash_words(batch.column("text"))
        seeds, at = window_marks(words, window_starts(words, run_words), seed_words, run_words)
        at = np.unique(at)
        around = slice_hashes(words.hashes, *surroundings(words, at, seed_words, run_words))
        yield pa.record_batch({"mark": pa.array(seeds[at].view(np.int64)), "around": pa.array(around.view(np.int64))})


def _bits(marks: DataFrame, n_bits: int) -> np.ndarray:
    """Bytes in which the bit of each of ``marks`` is set."""
    bit = F.col("mark").bitwiseAND(F.lit(n_bits - 1))
    parts = (marks.select(F.shiftright(bit, 15).cast("int").alias("part"), bit.bitwiseAND(F.lit(BITMAP - 1)).alias("bit"))
             .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    out = np.zeros(n_bits // 8, np.uint8)
    for row in parts.toLocalIterator():
        out[row.part * BITMAP // 8 : (row.part + 1) * BITMAP // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def _has_bit(bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
    bit = marks & np.uint64(8 * len(bits) - 1)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _keys(batches, bits, seed_words: int, run_words: int):
    repeated, varied = bits.value
    for batch in batches:
        words = hash_words(batch.column("text"))
        start = window_starts(words, run_words)
        seeds, at = window_marks(words, start, seed_words, run_words)
        each = _has_bit(varied, seeds[at])
        alike = np.unique(at[_has_bit(repeated, seeds[at]) & ~each])
        low, high = surroundings(words, alike, seed_words, run_words)
        start = start[each]
        key = np.concatenate([seeds[alike], slice_hashes(words.hashes, start, start + run_words)])
        low, high = np.concatenate([low, start]), np.concatenate([high, start + run_words])
        text = np.searchsorted(words.first, low, "right") - 1
        yield pa.record_batch({
            "key": pa.array(key.view(np.int64)), "place": batch.column("place").take(pa.array(text)),
            "row_key": batch.column("row_key").take(pa.array(text)),
            "span": pa.array((low - words.first[text]) << 32 | (high - low))})


def repeated_in_text(words: Words, run_words: int) -> np.ndarray:
    """First words of the windows that the same text has before, not
    overlapping."""
    start = window_starts(words, run_words)
    text = np.searchsorted(words.first, start, "right").astype(np.uint64)
    _, first, which = np.unique(slice_hashes(words.hashes, start, start + run_words) ^ mix(text), return_index=True, return_inverse=True)
    return start[start - start[first[which]] >= run_words]


def cut_spans(column: pa.Array, spans: pa.Array, run_words: int) -> tuple[list[str | None], list[int]]:
    """Texts without the given spans of words (first << 32 | number) and
    without what they repeat themselves, and the number of words cut."""
    words = hash_words(column)
    again = repeated_in_text(words, run_words)
    given = spans.flatten().to_numpy()
    text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
    low = np.concatenate([again, words.first[text] + (given >> 32)])
    high = np.concatenate([again + run_words, low[len(again):] + (given & 0xFFFFFFFF)])
    n = len(words.hashes) + 1
    gone = np.cumsum(np.bincount(low, minlength=n) - np.bincount(high, minlength=n)) > 0
    texts, removed = [], []
    for i, (first, end) in enumerate(zip(words.first[:-1], words.first[1:])):
        edges = np.flatnonzero(np.diff(np.concatenate(([False], gone[first:end], [False])))) + first
        if not len(edges):
            texts.append(column[i].as_py())
            removed.append(0)
            continue
        raw, at, out = words.data, int(words.offsets[i]), []
        for a, b in zip(edges[::2], edges[1::2]):
            after = int(words.starts[b]) if b < end else int(words.offsets[i + 1])
            out.append(raw[at : words.starts[a]].tobytes())
            if 10 in raw[words.ends[b - 1] : after] and not out[-1].endswith(b"\n"):
                out.append(b"\n")
            at = after
        out.append(raw[at : words.offsets[i + 1]].tobytes())
        texts.append(b"".join(out).decode("utf-8", "replace"))
        removed.append(int((edges[1::2] - edges[::2]).sum()))
    return texts, removed


def _cut(batches, run_words: int):
    for batch in batches:
        texts, removed = cut_spans(batch.column("text"), batch.column("spans"), run_words)
        yield pa.record_batch({"doc": batch.column("doc"), "text": pa.array(texts, pa.string()),
                               "words_removed": pa.array(removed, pa.int64())})


def remove_repeated_lines(docs: DataFrame, seed_words: int = 8, run_words: int = 32) -> DataFrame:
    """``docs`` with ``text`` freed of passages of ``run_words`` words or more
    that an earlier document, or the same text before, has too; adds
    ``words_removed``.

    Earlier means a smaller ``doc_id``.  Rows of one id count as one document
    and keep what they share; rows without an id come last.  Texts that are
    null, empty or shorter stay as they are, as does white space outside the
    cuts.  A column ``words_removed`` of the input is replaced.  ``seed_words``
    changes the cost, not the result.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    key = F.xxhash64("doc_id", "text").alias("row_key")
    sizes = {"seed_words": seed_words, "run_words": run_words}
    marks = materialize(docs.select("text").mapInArrow(partial(_marks, **sizes), "mark long, around long")
                        .groupBy("mark").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("varied"))
                        .where("n > 1").select("mark", "varied"))
    n_bits = min(MOST_BITS, max(BITMAP, 1 << (BITS_PER_MARK * marks.count()).bit_length()))
    bits = spark.sparkContext.broadcast((_bits(marks, n_bits), _bits(marks.where("varied"), n_bits)))

    last = (1 << 63) - 1
    keys = materialize(docs.select(key, F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("place"), "text")
                       .mapInArrow(partial(_keys, bits=bits, **sizes), "key long, place long, row_key long, span long"))
    firsts = (keys.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("latest"))
              .where("first < latest").select("key", "first"))
    later = (keys.join(firsts, "key").where("first < place")
             .groupBy("row_key").agg(F.collect_list("span").alias("spans")))

    columns = [c for c in docs.columns if c != "words_removed"]
    packed = docs.select(key, F.struct(*[c for c in columns if c != "text"]).alias("doc"), "text")
    schema = packed.select("doc", "text", F.lit(0).cast("long").alias("words_removed")).schema
    cut = packed.join(later, "row_key", "left").select("doc", "text", "spans").mapInArrow(partial(_cut, run_words=run_words), schema)
    return cut.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in columns], "words_removed")
