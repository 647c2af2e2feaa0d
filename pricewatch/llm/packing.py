"""Packing tokens of several sources into sequences of one length.

The documents of each source form one queue of tokens.  Every sequence is
filled from all queues by deficit round-robin: a queue is owed its share of the
sequence, gives what it owes in whole tokens, and carries the rest to the next
sequence.  So each sequence mixes the sources as the whole corpus, or the given
weights, do.

Partitions of sequences are packed independently.  Each gets the same share of
every queue, cut at whole tokens; the fraction of a token that a queue is behind
at the border is what it is owed when the partition begins.  The tokens left at
the end of a partition fill sequences whose lengths are powers of two, so
nothing is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.llm.words import distinct_words, text_bytes, word_spans
from pricewatch.session import materialize, prepare_python

SEQUENCE_TOKENS = 2048
# Tokens that one task packs.
PARTITION_TOKENS = 1 << 22
# A queue that is owed less waits for the next sequence, so pieces don't get tiny.
LEAST_PIECE = 32
# Text whose distinct words are encoded together, and words in one call.
CHUNK_BYTES = 1 << 24
WORDS_A_CALL = 256


# Letters and digits in ASCII, and its other visible signs.
LETTERS = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
MARKS = np.array([32 < b < 127 for b in range(256)]) & ~LETTERS


class WordIds:
    """Token ids of texts.  Tokenizers that never join characters across white
    space are asked once for each distinct word; others get whole texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = self._same(["a b\n c"], ["a", "b", "c"])
        # Whether a mark behind a letter or digit always begins a token, so words can be looked up without it.
        self.marks_apart = self._same(["it's 1.5 (end)."], ["it", "'s", "1", ".5", "(end", ").", ""])

        # Added tokens stand for themselves wherever their text occurs.
        self.whole = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _same(self, texts: list[str], parts: list[str]) -> bool:
        return self._encode(texts)[0].tolist() == self._encode(parts)[0].tolist()

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and how many each has."""
        ids = [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32) for text in texts]
        return np.concatenate([*ids, np.zeros(0, np.uint32)]), np.array([len(i) for i in ids], np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words: many in one call, told apart by where each id's
        characters stand."""
        flat, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), WORDS_A_CALL):
            part = words[at : at + WORDS_A_CALL]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
            starts = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            flat.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(part)))
        return np.concatenate(flat), np.concatenate(sizes)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode``, for a column of texts (null: empty)."""
        if not self.by_word:
            return self._encode(pc.fill_null(column, "").to_pylist())
        data, offsets = text_bytes(column)
        starts, ends = word_spans(data, offsets)
        if self.marks_apart and len(data) and not any(pc.any(pc.match_substring(column, token)).as_py() for token in self.whole):
            borders = np.zeros((2, len(data) + 1), bool)
            borders[:, 1:-1] = MARKS[data[1:]] & LETTERS[data[:-1]]
            borders[0, starts] = borders[1, ends] = True
            starts, ends = map(np.flatnonzero, borders)
        codes, words = distinct_words(data, starts, ends)
        flat, sizes = self._encode_words(words.to_pylist())
        ids_of = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), flat)
        after = np.concatenate(([0], np.cumsum(sizes[codes])))
        return ids_of.take(pa.array(codes)).flatten().to_numpy(), np.diff(after[np.searchsorted(starts, offsets)])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in larger tables, so fewer words come up twice."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= CHUNK_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _tokenize(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Rows with their token ids, and ``before``, the tokens that this task has
    met in the same queue."""
    word_ids = WordIds(path)
    kind = np.dtype("<u2" if max(word_ids.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
    met: dict[int, int] = {}
    for rows in _chunks(batches):
        ids, sizes = word_ids(rows.column("text"))
        ids = np.insert(ids.astype(kind), np.cumsum(sizes), end_id)
        sizes += 1
        offsets = (np.concatenate(([0], np.cumsum(sizes))) * kind.itemsize).astype(np.int32)
        before = []
        for queue, size in zip(rows.column("queue").to_pylist(), sizes.tolist()):
            before.append(met.get(queue, 0))
            met[queue] = before[-1] + size
        packed = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        yield from (rows.drop_columns("text").append_column("doc_tokens", pa.array(sizes)).append_column("before", pa.array(before, pa.int64()))
                    .append_column("ids", packed).combine_chunks().to_batches())


def fill_sequences(sizes: np.ndarray, weights: np.ndarray, owed: np.ndarray, length: int, least: int = 1) -> np.ndarray:
    """Tokens that each sequence (row) takes of each queue (column), until the
    queues are empty.  Queues without weight are served when all others are
    empty."""
    left, owed = sizes.astype(np.int64), owed.astype(float)
    total = int(left.sum())
    rest = total % length
    rooms = [length] * (total // length) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    taken = np.zeros((len(rooms), len(left)), np.int64)
    for row, room in enumerate(rooms):
        share = np.where(left > 0, weights, 0.0)
        if not share.any():
            share = left.astype(float)
        owed = np.where(left > 0, owed + room * share / share.sum(), 0.0)
        due = np.where(owed >= min(least, room), np.minimum(np.floor(owed), left), 0).astype(np.int64)
        # The most owed first: what they are due, then whatever still fits.
        order = np.argsort(-owed, kind="stable")
        give = np.diff(np.minimum(np.cumsum(due[order]), room), prepend=0)
        more = np.where(share[order] > 0, left[order] - give, 0)
        give += np.diff(np.minimum(np.cumsum(more), room - give.sum()), prepend=0)
        if give.sum() < room:
            give += np.diff(np.minimum(np.cumsum(left[order] - give), room - give.sum()), prepend=0)
        taken[row, order] = give
        left -= taken[row]
        owed -= taken[row]
    return taken


def _pack(parts: pa.Table, length: int, least: int) -> pa.Table:
    """All sequences of one partition."""
    parts = parts.sort_by([("queue", "ascending"), ("place", "ascending")])
    column = {name: parts.column(name).to_numpy() for name in ("queue", "weight", "owed", "start", "tokens", "doc_tokens")}
    first = np.flatnonzero(np.diff(column["queue"], prepend=column["queue"][0] - 1))
    taken = fill_sequences(np.add.reduceat(column["tokens"], first), column["weight"][first], column["owed"][first], length, least)
    # Everything below counts tokens from the first queue's first to the last one's last.
    part_at = np.cumsum(column["tokens"]) - column["tokens"]
    in_sequence = (np.cumsum(taken, axis=1) - taken).T.ravel()
    sequence = np.tile(np.arange(len(taken)), len(first))
    take = taken.T.ravel()
    take_at = (np.cumsum(take) - take)[take > 0]
    in_sequence, sequence = in_sequence[take > 0], sequence[take > 0]
    cuts = np.union1d(part_at, take_at)
    part = np.searchsorted(part_at, cuts, "right") - 1
    given = np.searchsorted(take_at, cuts, "right") - 1
    ends = np.append(cuts[1:], column["tokens"].sum())
    data = b"".join(parts.column("ids").to_pylist())
    ids = np.frombuffer(data, "<u2" if len(data) == 2 * ends[-1] else "<u4").astype("<u4")
    offsets = (np.append(cuts, ends[-1]) * 4).astype(np.int32)
    number = (parts.column("partition")[0].as_py() << 32) + sequence[given]
    return pa.table({
        "doc_id": parts.column("doc_id").take(pa.array(part)),
        "source": parts.column("source").take(pa.array(part)),
        "start": column["start"][part] + cuts - part_at[part],
        "length": ends - cuts,
        "doc_tokens": column["doc_tokens"][part],
        "sequence_id": number,
        "offset": in_sequence[given] + cuts - take_at[given],
        "ids": pa.BinaryArray.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
    })


def pack_sequences(docs: DataFrame, tokenizer: str, end_id: int, weights: dict[str, float] | None = None,
                   length: int = SEQUENCE_TOKENS, least: int = LEAST_PIECE) -> DataFrame:
    """Every token of ``docs`` (``doc_id``, ``text``, ``source``; other columns
    are left out) in one sequence of at most ``length`` tokens.

    One row per piece of a document: ``doc_id``, ``source``, ``start`` (its
    document's tokens before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids``, its token ids as little-endian
    unsigned 32-bit numbers.  ``tokenizer`` is a file that every executor has;
    ``end_id`` closes each document, so an empty or null text is one token.
    ``weights`` by source name default to the sources' tokens; sources without
    one come last.  The null source is a queue of its own, and repeated rows are
    packed as often as they stand there.
    """
    prepare_python(docs.sparkSession)
    rows = docs.select("doc_id", "source", F.xxhash64("source").alias("queue"), "text")
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    tokens = materialize(rows.mapInArrow(
        partial(_tokenize, path=tokenizer, end_id=end_id),
        f"doc_id {types['doc_id']}, source {types['source']}, queue long, doc_tokens long, before long, ids binary",
    ).withColumn("task", F.shiftright(F.monotonically_increasing_id(), 33)))

    # A document's place in its queue: what earlier tasks have, and its own task before it.
    earlier = Window.partitionBy("queue").orderBy("task")
    tasks = tokens.groupBy("queue", "task").agg(F.sum("doc_tokens").alias("size"))
    tasks = materialize(tasks.select("queue", "task", (F.sum("size").over(earlier) - F.col("size")).alias("earlier"),
                                     F.sum("size").over(Window.partitionBy("queue")).alias("total")))
    all_tokens = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    n = max(1, -(-all_tokens // PARTITION_TOKENS))
    weight = F.col("total").cast("double")
    if weights is not None:
        names = F.create_map(*[F.lit(x) for item in weights.items() for x in item])
        weight = F.coalesce(names[F.coalesce("source", F.lit(""))].cast("double"), F.lit(0.0))
    # Partition p holds the tokens from p * total / n to (p + 1) * total / n of each queue.
    big = "cast({} as decimal(20,0))"
    border = f"cast({big.format('partition + {}')} * total div {n} as bigint)"
    parts = (tokens.join(tasks, ["queue", "task"]).withColumn("place", F.col("earlier") + F.col("before")).withColumn("weight", weight)
             .selectExpr("*", f"""explode(sequence(({big.format('place + 1')} * {n} - 1) div total,
                                                   ({big.format('place + doc_tokens')} * {n} - 1) div total)) as partition""")
             .withColumn("from", F.greatest("place", F.expr(border.format(0))))
             .withColumn("to", F.least(F.expr("place + doc_tokens"), F.expr(border.format(1))))
             .withColumn("width", F.expr("length(ids) div doc_tokens"))
             .selectExpr("partition", "queue", "weight", "from as place", "doc_id", "source", "doc_tokens", "from - place as start",
                         "to - from as tokens",
                         f"double({big.format('partition')} * total % {n}) / {n} as owed",
                         "substring(ids, int((from - place) * width + 1), int((to - from) * width)) as ids"))

    def pack(partition: pa.Table) -> pa.Table:
        return _pack(partition, length, least)

    return parts.groupBy("partition").applyInArrow(
        pack, f"doc_id {types['doc_id']}, source {types['source']}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary")
