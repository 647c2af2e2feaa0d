"""Phrases against a plain count of every n-gram, and filters against what was put in."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from pricewatch.llm.collocations import COUNTED_AT_ONCE, Grams, _count, _merge, collocations, permute, read_filter, restore, summed, write_filter
from tests.conftest import data_dir


def counted_plainly(docs, least, most_covered, best):
    """(lang, rank, phrase, a, l, r, n, score) from ``docs``, pairs of text and language."""
    grams, sizes = defaultdict(Counter), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for n in (1, 2, 3):
                grams[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, count in grams.items():
        covered = Counter()
        for gram, a in count.items():
            if len(gram) == 3 and a >= least:
                for pair in (gram[:2], gram[1:]):
                    covered[pair] = max(covered[pair], a)
        found = []
        for gram, a in count.items():
            if len(gram) > 1 and a >= least and not (len(gram) == 2 and 100 * covered[gram] >= most_covered * a and covered[gram]):
                cuts = [(1000000 * a * a // (count[gram[:k]] * count[gram[k:]]), k) for k in range(1, len(gram))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(gram).encode(), count[gram[:k]], count[gram[k:]]))
        rows += [(lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score)
                 for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables_match_a_plain_count(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    rows = collocations(docs).collect()
    assert rows
    assert sorted(map(tuple, rows)) == counted_plainly([(r.text, r.lang) for r in docs.select("text", "lang").collect()], 10, 50, 2000)


def test_odd_rows(spark):
    """Texts made up for the test: overlaps, ties, nulls, blanks and a text of one endless phrase."""
    random = np.random.default_rng(3)
    texts = [(" ".join(random.choice(list("abcdeFG"), 40)) + random.choice([".", "\r", " , "]), ["x", None, "und"][i % 3]) for i in range(80)]
    texts += [("a a a a a a", "x")] * 5 + [(None, "x"), ("", None), (" \t\n.", "empty"), ("É\x00é \xa0 b " * 5000, "long"), ("ab c" * 9, "few")]
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in texts], "text string, lang string, count int")
    for least, covered, best in ((2, 50, 30), (1, 100, 5), (5, 10, 1000)):
        rows = collocations(docs.repartition(5), least, covered, best).collect()
        assert sorted(map(tuple, rows)) == counted_plainly(texts, least, covered, best)


def test_tables_without_phrases(spark):
    for rows in ([], [(None, None)], [("one two three", "x")]):
        assert collocations(spark.createDataFrame(rows, "text string, lang string")).collect() == []


def test_many_filters_merge_to_the_same_counts(spark, monkeypatch):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    once = collocations(docs).collect()
    monkeypatch.setattr("pricewatch.llm.collocations.BLOCK_GRAMS", 1000)
    assert sorted(collocations(docs.repartition(7)).collect()) == sorted(once)


@pytest.mark.parametrize("bits", [1, 2, 7, 16, 21, 27, 32])
def test_filters_lose_nothing(bits):
    random = np.random.default_rng(bits)
    left = random.integers(0, 1 << 2 * bits, 3000, np.uint64)
    right = random.integers(0, 1 << bits, 3000, np.uint64)
    a, b = permute(left, right, bits)
    assert all((x == y).all() for x, y in zip(restore(a, b, bits), (left, right)))
    block_bits = min(3, 2 * bits - 1)
    grams = summed(Grams(a, b, random.integers(1, 1 << 40, 3000)))
    for block in range(1 << block_bits):
        inside = grams.left >> np.uint64(2 * bits - block_bits) == block
        part = Grams(*(x[inside] for x in grams))
        if inside.any():
            again = read_filter(write_filter(part, bits, block_bits), block, bits, block_bits)
            assert all((x == y).all() for x, y in zip(again, part))


def test_counting_takes_little_memory():
    """Random words, of which few n-grams share a counter."""
    ids = np.arange(1, 1 << 16)
    known = pa.array([[{"place": int(i) - 1, "id": int(i)} for i in ids]], pa.list_(pa.struct({"place": pa.int32(), "id": pa.int64()})))
    stream = np.random.default_rng(5).choice(ids, COUNTED_AT_ONCE).astype("<u4").tobytes()
    batch = pa.record_batch([pa.array([stream], pa.binary()), known], ["stream", "known"])
    tracemalloc.start()
    try:
        filters = pa.Table.from_batches(list(_count(iter([batch]), 17, 2)))
        assert tracemalloc.get_traced_memory()[1] < 120 * COUNTED_AT_ONCE
        block = filters.filter(pc.equal(filters.column("block"), 0))
        tracemalloc.reset_peak()
        assert _merge(block, 17, 2, 2).num_rows
        assert tracemalloc.get_traced_memory()[1] < 60 * sum(block.column("counters").to_pylist())
    finally:
        tracemalloc.stop()
    assert sum(filters.column("counters").to_pylist()) > 1.9 * COUNTED_AT_ONCE
