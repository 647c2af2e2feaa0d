"""Phrases whose words belong together, from exact counts of word n-grams.

Frequent words get dense ids, so an n-gram is a short packed number.  A Feistel
network permutes these numbers one-to-one.  The first bits of a permuted number,
its quotient, say where its counter stands; a counting quotient filter stores
only the rest, the remainder, so it is small and yet loses nothing: the n-gram
can be computed back.  Tasks count their share of the texts in such filters,
cut into blocks by quotient.  The filters of a block are sorted, so they merge
into one, whatever part of the corpus they come from.

An n-gram of words that are rarer than the least count can't reach it, so only
frequent words are counted in phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.llm.words import distinct_words, mix, text_bytes, word_spans
from pricewatch.session import materialize, prepare_python

PHRASE_ENDS = np.zeros(256, bool)
PHRASE_ENDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
BETWEEN_WORDS = PHRASE_ENDS.copy()
BETWEEN_WORDS[[ord(" "), ord("\t")]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words whose n-grams are packed at a time, words that one task counts together,
# and n-grams that one block holds.
PACKED_AT_ONCE = 1 << 18
COUNTED_AT_ONCE = 1 << 22
BLOCK_GRAMS = 1 << 22
ROUND_KEYS = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, 0x8CB92BA72F3D8DD7)
# A block's filters are merged in 2 to this power steps.
MERGE_BITS = 3
# Parts in which the best phrases of a language are found before they are compared.
RANKING_PARTS = 64


class Grams(NamedTuple):
    """Packed n-grams: two word ids in ``left``, the third or 0 in ``right``."""

    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray


def permute(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Scatter n-grams of ``bits`` a word over all numbers of their width."""
    for key in ROUND_KEYS:
        right = right ^ mix(left + np.uint64(key)) >> np.uint64(64 - bits)
        left = left ^ mix(right + np.uint64(key)) >> np.uint64(64 - 2 * bits)
    return left, right


def restore(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Undo ``permute``."""
    for key in reversed(ROUND_KEYS):
        left = left ^ mix(right + np.uint64(key)) >> np.uint64(64 - 2 * bits)
        right = right ^ mix(left + np.uint64(key)) >> np.uint64(64 - bits)
    return left, right


def summed(grams: Grams) -> Grams:
    """One counter for each n-gram, sorted."""
    if not len(grams.left):
        return grams
    order = np.lexsort((grams.right, grams.left))
    left, right = grams.left[order], grams.right[order]
    new = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))
    return Grams(left[new], right[new], np.add.reduceat(grams.counts[order], np.flatnonzero(new)))


def merged(parts: list[Grams], cuts: np.ndarray) -> Iterator[Grams]:
    """One counter for each n-gram of all ``parts``, sorted, from one of the
    ``cuts`` to the next at a time: sorting takes many times the room of what is
    sorted.  Each part is in order at least as far as the cuts go."""
    places = [[*np.searchsorted(part.left, cuts), len(part.left)] for part in parts]
    for k in range(len(cuts)):
        slices = ([column[at[k] : at[k + 1]] for column in part] for part, at in zip(parts, places))
        grams = summed(Grams(*map(np.concatenate, zip(*slices))))
        if len(grams.left):
            yield grams


def _narrow(values: np.ndarray, bits: int) -> bytes:
    """Whole bytes that hold ``bits`` of each value."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)]).tobytes()


def _wide(data: bytes, n: int, bits: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, : -(-bits // 8)] = np.frombuffer(data, np.uint8).reshape(n, -(-bits // 8))
    return out.view("<u8").ravel()


def write_filter(grams: Grams, bits: int, block_bits: int) -> dict:
    """Counting quotient filter of sorted, permuted n-grams of one block.

    Behind the block's bits, as many bits of a number as there are counters
    form its quotient.  ``runs`` has, for each quotient in turn, a one for every
    counter and then a zero."""
    n = len(grams.left)
    quotient_bits = min(n.bit_length() - 1, 2 * bits - block_bits)
    rest = 2 * bits - block_bits - quotient_bits
    quotient = (grams.left >> np.uint64(rest)) & np.uint64((1 << quotient_bits) - 1)
    runs = np.zeros(n + (1 << quotient_bits), np.uint8)
    runs[quotient.astype(np.int64) + np.arange(n)] = 1
    count_bits = int(grams.counts.max()).bit_length()
    return {"counters": n, "quotient_bits": quotient_bits, "count_bits": count_bits, "runs": np.packbits(runs).tobytes(),
            "remainders": _narrow(grams.left & np.uint64((1 << rest) - 1), rest) + _narrow(grams.right, bits),
            "counts": _narrow(grams.counts, count_bits)}


def read_filter(row: dict, block: int, bits: int, block_bits: int) -> Grams:
    """The n-grams that ``write_filter`` stored, permuted and sorted."""
    n = row["counters"]
    rest = 2 * bits - block_bits - row["quotient_bits"]
    runs = np.unpackbits(np.frombuffer(row["runs"], np.uint8))
    quotient = (np.flatnonzero(runs) - np.arange(n)).astype(np.uint64)
    cut = n * -(-rest // 8)
    left = (np.uint64(block << row["quotient_bits"]) + quotient) << np.uint64(rest) | _wide(row["remainders"][:cut], n, rest)
    return Grams(left, _wide(row["remainders"][cut:], n, bits), _wide(row["counts"], n, row["count_bits"]).astype(np.int64))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language as numbers: 1 for ``words[0]`` and so on, 0 between
    phrases that don't touch."""
    for batch in batches:
        for language in batch.column("lang").unique():
            data, offsets = text_bytes(batch.column("text").filter(pc.equal(batch.column("lang"), language)))
            data = LOWER[data]
            starts, ends = word_spans(data, offsets, BETWEEN_WORDS)
            if not len(starts):
                continue
            codes, words = distinct_words(data, starts, ends, BETWEEN_WORDS)
            gaps = np.concatenate(([0], np.cumsum(PHRASE_ENDS[data])))
            apart = gaps[starts[1:]] != gaps[ends[:-1]]
            apart |= np.diff(np.searchsorted(offsets, starts, "right")) > 0
            stream = np.insert(codes + 1, np.flatnonzero(apart) + 1, 0).astype("<u4")
            yield pa.record_batch([pa.array([language.as_py()]), pa.array([words.to_pylist()]),
                                   pa.array([np.bincount(codes, minlength=len(words))]), pa.array([stream.tobytes()], pa.binary())],
                                  ["lang", "words", "counts", "stream"])


def _packed(words: np.ndarray, bits: int, block_bits: int) -> Iterator[tuple[int, Grams]]:
    """Permuted pairs and triples of a stream of word ids, ordered by block, and
    the number of words that they begin with."""
    padded = np.append(words, np.zeros(2, np.uint64))
    for at in range(0, len(words), PACKED_AT_ONCE):
        n = min(PACKED_AT_ONCE, len(words) - at)
        first, second, third = (padded[at + k : at + k + n] for k in range(3))
        pairs = (first > 0) & (second > 0)
        left, third = (first << np.uint64(bits) | second)[pairs], third[pairs]
        left, right = permute(np.concatenate((left, left[third > 0])), np.concatenate((np.zeros_like(third), third[third > 0])), bits)
        # Short numbers are sorted in linear time.
        blocks = (left >> np.uint64(2 * bits - block_bits)).astype(np.uint16 if block_bits <= 16 else np.uint64)
        order = np.argsort(blocks, kind="stable")
        yield n, Grams(left[order], right[order].astype(np.uint32), np.broadcast_to(np.int64(1), len(order)))


def _count(batches: Iterator[pa.RecordBatch], bits: int, block_bits: int) -> Iterator[pa.RecordBatch]:
    """Filters of the pairs and triples of frequent words in encoded texts."""
    block_at = np.uint64(2 * bits - block_bits)
    cuts = np.arange(1 << block_bits, dtype=np.uint64) << block_at

    def filters(parts: list[Grams]) -> Iterator[pa.RecordBatch]:
        rows = []
        for grams in merged(parts, cuts):
            rows.append({"block": int(grams.left[0] >> block_at)} | write_filter(grams, bits, block_bits))
            if len(rows) == 64:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    parts, size = [], 0
    for batch in batches:
        for stream, known in zip(batch.column("stream"), batch.column("known")):
            places, ids = known.values.flatten()
            ids_of = np.zeros(max(pc.max(places).as_py() + 2, 1), np.uint64)
            ids_of[places.to_numpy() + 1] = ids.to_numpy()
            codes = np.frombuffer(stream.as_buffer(), "<u4")
            words = np.where(codes < len(ids_of), ids_of[np.minimum(codes, len(ids_of) - 1)], np.uint64(0))
            for n, grams in _packed(words, bits, block_bits):
                parts.append(grams)
                size += n
                if size >= COUNTED_AT_ONCE:
                    yield from filters(parts)
                    parts, size = [], 0
    if parts:
        yield from filters(parts)


def _merge(filters: pa.Table, bits: int, block_bits: int, least: int) -> pa.Table:
    """Frequent n-grams of one block, as word ids (0: no third word)."""
    block = filters.column("block")[0].as_py()
    parts = [read_filter(row, block, bits, block_bits) for batch in filters.to_batches(64) for row in batch.to_pylist()]
    steps = min(MERGE_BITS, 2 * bits - block_bits)
    cuts = (np.uint64(block << steps) + np.arange(1 << steps, dtype=np.uint64)) << np.uint64(2 * bits - block_bits - steps)
    often = [Grams(*(x[grams.counts >= least] for x in grams)) for grams in merged(parts, cuts)]
    grams = Grams(*map(np.concatenate, zip(*often)))
    left, right = restore(grams.left, grams.right, bits)
    return pa.table({"first": (left >> np.uint64(bits)).astype(np.int64), "second": (left & np.uint64((1 << bits) - 1)).astype(np.int64),
                     "third": right.astype(np.int64), "a": grams.counts})


def _numbered(words: DataFrame) -> DataFrame:
    """Rows with an ``id``, from 1 on without gaps."""
    words = materialize(words.withColumn("place", F.monotonically_increasing_id()))
    task = F.shiftright("place", 33).alias("task")
    # One row for each task that wrote words.
    sizes = words.groupBy(task).count()
    sizes = sizes.select("task", (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias("before"))
    return materialize(words.withColumn("task", task).join(F.broadcast(sizes), "task")
                       .withColumn("id", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("task", "place", "before"))


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words that stand ``least`` times in a language (``lang``, ``word``,
    ``count``, ``id``), its pairs and triples of words that do (``first``,
    ``second``, ``third``, word ids or 0, and count ``a``), and the number ``n``
    of all words of each ``lang``."""
    prepare_python(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    encoded = materialize(texts.mapInArrow(_encode, "lang string, words array<string>, counts array<long>, stream binary")
                          .withColumn("part", F.monotonically_increasing_id()))
    entries = encoded.select("part", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
    counts = materialize(entries.groupBy("lang", F.col("entry.words").alias("word")).agg(F.sum("entry.counts").alias("count")))
    sizes = counts.groupBy("lang").agg(F.sum("count").alias("n"))
    words = _numbered(counts.where(F.col("count") >= least))
    top, tokens = words.agg(F.max("id")).first()[0] or 1, sizes.agg(F.sum("n")).first()[0] or 1
    bits = top.bit_length()
    if bits > 32:
        raise ValueError("more than 2**32 frequent words; raise the least count")
    block_bits = min((2 * tokens // BLOCK_GRAMS).bit_length(), 2 * bits - 1)

    known = (entries.select("part", "place", "lang", F.col("entry.words").alias("word")).join(words, ["lang", "word"])
             .groupBy("part").agg(F.collect_list(F.struct("place", "id")).alias("known")))
    filters = encoded.select("part", "stream").join(known, "part").select("stream", "known").mapInArrow(
        partial(_count, bits=bits, block_bits=block_bits),
        "block long, counters long, quotient_bits long, count_bits long, runs binary, remainders binary, counts binary")

    def merge(block: pa.Table) -> pa.Table:
        return _merge(block, bits, block_bits, least)

    grams = materialize(filters.groupBy("block").applyInArrow(merge, "first long, second long, third long, a long"))
    return words, grams, sizes


def collocations(docs: DataFrame, least: int = 10, most_covered: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two or three words of each language.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); other columns are left
    out.  A-Z count as lower case; words end at blanks, and no phrase reaches
    across ``.,;:!?`` or a line's end.  A phrase found ``a`` times, cut in two
    parts found ``l`` and ``r`` times, scores ``a * a / (l * r)`` in millionths;
    its weakest cut counts, of equal ones the first.  A pair goes if at least
    ``most_covered`` percent of its places lie in one and the same triple.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``; ties rank by ``a``, then by phrase.  Null and
    empty texts add nothing; repeated rows count as often as they stand there.
    """
    words, grams, sizes = count_phrases(docs, least)
    for place, name in enumerate(("first", "second", "third"), 1):
        texts = words.select(F.col("id").alias(name), F.col("word").alias(f"word_{place}"), F.col("count").alias(f"count_{place}"),
                             *["lang"] * (place == 1))
        grams = grams.join(texts, name, "left" if name == "third" else "inner")
    pairs, triples = grams.where("third = 0"), grams.where("third > 0")

    def score(l: str, r: str):
        return F.expr(f"struct(1000000 * cast(a as decimal(16,0)) * cast(a as decimal(16,0)) "
                      f"div (cast({l} as decimal(19,0)) * cast({r} as decimal(19,0))) as score, {l} as l, {r} as r)")

    counts = pairs.select("first", "second", F.col("a").alias("count_12"))
    scored = (triples.join(counts, ["first", "second"])
              .join(counts.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("count_12").alias("count_23")),
                    ["second", "third"])
              .withColumns({"cut_1": score("count_1", "count_23"), "cut_2": score("count_12", "count_3")})
              .select("lang", F.concat_ws(" ", "word_1", "word_2", "word_3").alias("phrase"), "a",
                      F.when(F.col("cut_1.score") <= F.col("cut_2.score"), F.col("cut_1")).otherwise(F.col("cut_2")).alias("cut")))
    covers = (triples.select("a", F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"))
              .groupBy("pair.first", "pair.second").agg(F.max("a").alias("covered")))
    alone = (pairs.join(covers, ["first", "second"], "left").where(f"covered is null or 100 * covered < {most_covered} * a")
             .select("lang", F.concat_ws(" ", "word_1", "word_2").alias("phrase"), "a", score("count_1", "count_2").alias("cut")))
    found = scored.unionByName(alone).select("lang", "phrase", "a", "cut.*")

    # The best of each part first, so no task ranks all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    found = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return found.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
