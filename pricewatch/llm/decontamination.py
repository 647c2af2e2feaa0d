"""Finding copies of benchmark items in training documents, edited ones too.

1. Seeds are pairs of words that stand next to each other or with one word
   between, in the item and in the document.  A copy that reaches the least
   score keeps a number of them, whatever its edits are (``seeds_kept``).
2. Of each item's seeds the most frequent are left out, as many as a copy can
   spare; the rare rest is looked up, and a stretch of the document is a
   candidate if it has as many of them as a copy must have.
3. A stretch that has too few of the item's words for the least score,
   whatever their order, is passed over.
4. Smith-Waterman alignment of item and stretch, word by word, scores the
   copy: 1 for each equal word, less half a point for each word replaced,
   added or left out, divided by the item's words.

Items are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.words import PUNCTUATION, hash_words, mix
from pricewatch.session import prepare_python

# Items of fewer words match nothing.
LEAST_WORDS = 3
EDIT_COST = 0.5
# Characters of benchmark text that executors hold at a time.
BLOCK_CHARS = 20_000_000


def word_pairs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pairs of words at most one word apart, and the place of
    the first word of each."""
    pairs = [mix(mix(hashes[:-gap]) + hashes[gap:]) for gap in (1, 2)]
    return np.concatenate(pairs), np.concatenate([np.arange(len(p)) for p in pairs])


def seeds_kept(lengths: np.ndarray, least: float) -> np.ndarray:
    """Places of an item at which every copy that scores ``least`` has a seed.

    Between two matched words that aren't a seed lie two edits or more, which
    cost what a match earns.  So a copy with ``s`` seeds scores at most
    ``s + 1`` points.
    """
    return np.maximum(1, np.ceil(least * lengths - 1 - 1e-9)).astype(np.int64)


class Items:
    """Word hashes of a block of items, with an index from seed to place."""

    def __init__(self, texts: list[str | None], least: float):
        words = hash_words(pa.array(texts, pa.string()), lower=True, separators=PUNCTUATION)
        self.words = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        self.lengths = np.diff(words.first)
        seeds, at = word_pairs(words.hashes)
        gap = np.repeat([1, 2], [max(0, len(words.hashes) - 1), max(0, len(words.hashes) - 2)])
        item = np.searchsorted(words.first, at, "right") - 1
        inside = (at + gap < words.first[item + 1]) & (self.lengths[item] >= LEAST_WORDS)
        self.seeds, which = np.unique(seeds[inside], return_inverse=True)
        order = np.argsort(which, kind="stable")
        # Places count through all items.
        self.item, self.place = item[inside][order], at[inside][order]
        self.start = words.first[:-1]
        self.first = np.searchsorted(which[order], np.arange(len(self.seeds) + 1))
        kept = seeds_kept(self.lengths, least)
        self.spared = (kept - 1) // 2
        self.needed = kept - self.spared
        # Most words of a document are ruled out by one bit of their seed.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(self.seeds >> np.uint64(42)).astype(np.int64)] = True

    def find(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known seeds, and which they are."""
        at = np.flatnonzero(self.maybe[(seeds >> np.uint64(42)).astype(np.int64)])
        which = np.minimum(np.searchsorted(self.seeds, seeds[at]), max(0, len(self.seeds) - 1))
        hit = self.seeds[which] == seeds[at] if len(self.seeds) else np.zeros(0, bool)
        return at[hit], which[hit]

    def postings(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each place of each seed in ``which``: the index of the seed there,
        and the posting."""
        times = self.first[which + 1] - self.first[which]
        index = np.repeat(np.arange(len(which)), times)
        return index, np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + self.first[which[index]]

    def rare(self, which: np.ndarray) -> np.ndarray:
        """Whether each posting counts for documents with the seeds ``which``:
        of each item, the places with most hits are left out, as far as a copy
        can spare them."""
        seen, hits = np.unique(which, return_counts=True)
        index, posting = self.postings(seen)
        places, of = np.unique(self.place[posting], return_inverse=True)
        load = np.bincount(of, hits[index], len(places))
        item = np.searchsorted(self.start, places, "right") - 1
        order = np.lexsort((-load, item))
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        common = np.zeros(len(places), bool)
        common[order] = rank < self.spared[item[order]]
        counts = np.ones(len(self.place), bool)
        counts[posting] = ~common[of]
        return counts


def _stretches(words, items: Items) -> np.ndarray:
    """Rows of (document, item, first word, word after the last): where copies
    of items may lie in the documents of ``words``."""
    seeds, start = word_pairs(words.hashes)
    found, which = items.find(seeds)
    at, gap = start[found], np.where(found < len(words.hashes) - 1, 1, 2)
    doc = np.searchsorted(words.first, at, "right") - 1
    inside = at + gap < words.first[doc + 1]
    at, which, doc = at[inside], which[inside], doc[inside]
    hit, posting = items.postings(which)
    counts = items.rare(which)[posting]
    hit, posting = hit[counts], posting[counts]
    item, place = items.item[posting], items.place[posting]
    length = items.lengths[item]
    # Edits shift the words of one copy by 1.2 times the item's length at most,
    # so its seeds lie within two parts of each other.
    part = (at[hit] - (place - items.start[item])) // length
    doc, item, part, _ = np.unique(np.stack([doc[hit], item, part, place], 1), axis=0).T
    rows, seeds = np.unique(np.stack([doc, item, part], 1), axis=0, return_counts=True)
    doc, item, part = rows.T
    pair = np.cumsum(np.concatenate(([0], (np.diff(doc) != 0) | (np.diff(item) != 0)))) if len(doc) else doc
    span = int(part.max() - part.min()) + 5 if len(part) else 5
    key = pair * span + part - (part.min() if len(part) else 0)
    total = np.concatenate(([0], np.cumsum(seeds)))
    near = total[np.searchsorted(key, key + 2, "right")] - total[np.searchsorted(key, key - 2)]
    good = near >= items.needed[item]
    doc, item, part = doc[good], item[good], part[good]
    length = items.lengths[item]
    return np.stack([doc, item, np.maximum(words.first[doc], (part - 2) * length),
                     np.minimum(words.first[doc + 1], (part + 4) * length)], 1)


def alignment_scores(items: list[np.ndarray], stretches: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each item with its stretch, as a share of the
    item's words; all pairs advance together, one item word at a time."""
    def padded(rows, fill):
        out = np.full((len(rows), max(map(len, rows))), fill, np.uint64)
        for line, row in zip(out, rows):
            line[: len(row)] = row
        return out

    left, right = padded(items, 0), padded(stretches, 1)
    slope = np.arange(right.shape[1] + 1, dtype=np.float32) * np.float32(EDIT_COST)
    best, above = np.zeros(len(items), np.float32), np.zeros((len(items), right.shape[1] + 1), np.float32)
    for k in range(left.shape[1]):
        row = np.maximum(above - np.float32(EDIT_COST), 0)
        equal = left[:, k : k + 1] == right
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(equal, np.float32(1), np.float32(-EDIT_COST)))
        # A gap in the item: the best cell to the left, less the words skipped.
        above = np.maximum.accumulate(row + slope, axis=1) - slope
        best = np.maximum(best, above.max(axis=1))
    return best / np.array([len(i) for i in items])


def _copies(batches, items, least: float):
    items = items.value
    for batch in batches:
        words = hash_words(batch.column("text"), lower=True, separators=PUNCTUATION)
        found = [(doc, item, words.hashes[low:high]) for doc, item, low, high in _stretches(words, items).tolist()
                 if np.isin(items.words[item], words.hashes[low:high]).mean() >= least]
        found.sort(key=lambda row: items.lengths[row[1]])
        scores = [np.zeros(0)]
        for a in range(0, len(found), 128):
            part = found[a : a + 128]
            scores.append(alignment_scores([items.words[item] for _, item, _ in part], [stretch for *_, stretch in part]))
        scores = np.concatenate(scores)
        good = np.flatnonzero(scores >= least)
        docs = pa.array([found[i][0] for i in good], pa.int64())
        yield pa.record_batch({"row_key": batch.column("row_key").take(docs), "doc_id": batch.column("doc_id").take(docs),
                               "item": pa.array([found[i][1] for i in good], pa.int32()), "score": pa.array(scores[good])})


def _blocks(benchmark: DataFrame, block_chars: int):
    """Items of the benchmark, a bounded number of characters at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        block.append(row)
        size += len(row.text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, least: float = 0.4,
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row for each document (``doc_id``, ``text``) and benchmark item
    (``item_id``, ``text``) of which the document holds a copy.

    Returns ``row_key`` (hash of id and text), ``doc_id``, ``item_id`` and
    ``score``, ``least`` to 1.  Words are runs of letters and digits, A-Z in
    lower case.  Null texts and items of fewer than three words match nothing;
    repeated rows of either table count once.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    id_type, item_type = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text").where("text is not null")
    found = []
    for block in _blocks(benchmark, block_chars):
        items = spark.sparkContext.broadcast(Items([row.text for row in block], least))
        copies = keyed.mapInArrow(partial(_copies, items=items, least=least),
                                  f"row_key long, doc_id {id_type}, item int, score double")
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)],
                                      f"item int, item_id {item_type}")
        found.append(copies.join(names, "item"))
    if not found:
        return spark.createDataFrame([], f"row_key long, doc_id {id_type}, item_id {item_type}, score double")
    return (reduce(DataFrame.unionByName, found).groupBy("row_key", "doc_id", "item_id")
            .agg(F.max("score").alias("score")))


def without_benchmark_copies(docs: DataFrame, benchmark: DataFrame, least: float = 0.4) -> DataFrame:
    """``docs`` without the documents that hold a copy of a benchmark item;
    columns stay as they are."""
    copies = benchmark_copies(docs, benchmark, least).select("row_key").distinct()
    packed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct(*docs.columns).alias("doc"))
    return packed.join(copies, "row_key", "left_anti").select("doc.*")
