"""Packing into sequences: every token lands once, and every sequence mixes the sources as asked."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from pricewatch.llm.packing import fill_sequences, pack_sequences

WORDS = "the price of corn rose 3.5% while Wheat didn't move, said USDA's report".split()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_ids(tokenizer, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids + [1]


def sequences(rows):
    """Ids of each sequence, after a check that its pieces leave no gap."""
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(found[r.sequence_id])
        found[r.sequence_id] += np.frombuffer(r.ids, "<u4").tolist()
    return found


def test_round_trip_of_odd_rows(spark, tokenizer):
    """Texts made up for the test: null, empty, repeated, very long, and words in several scripts."""
    random = np.random.default_rng(1)
    docs = [(i, " ".join(random.choice(WORDS, random.integers(1, 300))), f"s{i % 3}", "x") for i in range(60)]
    docs += [(100, None, "s0", "x"), (101, "", None, "x"), (102, " \n\t ", None, None), (7, docs[7][1], "s1", "x"), (7, docs[7][1], "s1", "x"),
             (103, "word " * 30_000, "long", "x"), (104, "Ünïcode straße　漢字 é <|endoftext|> \x0b\x0c end", "s2", "x"), (None, "no id", "s2", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, sequence_id string")
    rows = pack_sequences(df, tokenizer, end_id=1, length=256).collect()
    lengths = [len(ids) for ids in sequences(rows).values()]
    assert all(n == 256 or n & (n - 1) == 0 and n < 256 for n in lengths)
    assert sum(n < 256 for n in lengths) <= 8
    # Copies of a row are alike, so each document's pieces cover its ids as often as it stands there.
    covered = defaultdict(lambda: defaultdict(int))
    for r in rows:
        for i, token in enumerate(np.frombuffer(r.ids, "<u4").tolist()):
            covered[r.doc_id][r.start + i, token] += 1
    for doc_id, text, *_ in docs:
        times = sum(d[0] == doc_id for d in docs)
        assert covered[doc_id] == {(i, token): times for i, token in enumerate(token_ids(tokenizer, text))}


def test_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert pack_sequences(docs, tokenizer, end_id=1).collect() == []


def test_sequences_keep_to_the_weights_while_sources_last(spark, tokenizer):
    docs = spark.createDataFrame([(i, "corn " * 200, "ab"[i % 2]) for i in range(200)], "doc_id long, text string, source string")
    rows = pack_sequences(docs, tokenizer, end_id=1, weights={"a": 3, "b": 1}, length=512).collect()
    taken = defaultdict(int)
    for r in rows:
        taken[r.sequence_id, r.source] += r.length
    mixed = [s for s, source in taken if source == "a" and taken[s, "b"]]
    assert len(mixed) >= 50
    assert all(abs(taken[s, "a"] - 384) <= 32 for s in sorted(mixed)[:-1])


def test_many_partitions_share_every_source(spark, tokenizer, monkeypatch):
    monkeypatch.setattr("pricewatch.llm.packing.PARTITION_TOKENS", 2_000)
    docs = spark.createDataFrame([(i, "corn wheat " * (i % 90), f"s{i % 4 * (i % 3)}") for i in range(300)], "doc_id long, text string, source string")
    rows = pack_sequences(docs, tokenizer, end_id=1, length=128).collect()
    sequences(rows)
    total = sum(i % 90 * 2 + 1 for i in range(300))
    assert sum(r.length for r in rows) == total
    partitions = {r.sequence_id >> 32 for r in rows}
    assert len(partitions) == -(-total // 2_000)
    assert {(r.sequence_id >> 32, r.source) for r in rows} >= {(p, f"s{i}") for p in partitions for i in range(3)}


@pytest.mark.parametrize("seed", range(20))
def test_deficits_stay_small(seed):
    random = np.random.default_rng(seed)
    sizes = random.integers(0, 20_000, random.integers(1, 12))
    taken = fill_sequences(sizes, sizes.astype(float), np.zeros(len(sizes)), 512, least=8)
    assert (taken >= 0).all() and (taken.sum(axis=0) == sizes).all()
    assert (taken.sum(axis=1)[: sizes.sum() // 512] == 512).all()
    if sizes.sum():
        due = np.cumsum(taken.sum(axis=1))[:, None] * sizes / sizes.sum()
        assert np.abs(np.cumsum(taken, axis=0) - due).max() <= 8 * len(sizes)
