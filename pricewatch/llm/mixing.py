"""Mixing the sources of a corpus to target weights.

1. The words of each source form one stream, cut into blocks of equal length.
2. For each output shard, a multinomial draw tells how many of its slots each
   source fills.  Chances follow what is left of the sources' targets, so the
   whole mix meets them.
3. A source's slots are numbered through all shards.  A pseudorandom
   permutation of its block indexes maps slot number to block; past the last
   block the next round over the source begins.
4. Slots and blocks are joined by index.

The plan for all shards is a small table of counts.  Slots, blocks and their
join are distributed, and no step needs the rows of one source together.
"""

from __future__ import annotations

from math import gcd

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.session import broadcast_small, materialize

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 64
SHARDS = 64
# Documents whose words are numbered together, and slots made from one row.
BUCKET_DOCS = 2_000
SLOT_RUN = 10_000


def words_with_space(text: str) -> Column:
    """Array of the words of a text, each with the white space behind it."""
    body = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "^[ \\t-\\r]+", "")
    return F.array_remove(F.split(body, "(?<=[ \\t-\\r])(?=[^ \\t-\\r])"), "")


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all words, dealt by
    weight.  No source gives more than ``most`` times its size; what is above
    is dealt anew among the others, until none is above."""
    out, open_, left = [0.0] * len(sizes), {i for i, size in enumerate(sizes) if size}, share * sum(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        above = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        for i in above or open_:
            out[i] = most * sizes[i] if above else left * weights[i] / total
        if not above:
            break
        left -= sum(out[i] for i in above)
        open_ -= above
    return out


def draw_shards(slots: list[int], shards: int, seed: int) -> list[tuple[int, int, int, int]]:
    """(shard, source, first slot number, slots) of a mix in which source i
    fills ``slots[i]`` slots in all; each shard is a multinomial draw by what
    the sources have left."""
    random = np.random.default_rng(seed)
    left = np.array(slots, np.int64)
    out = []
    for shard in range(shards):
        room = int(left.sum()) // (shards - shard)
        drawn = np.zeros(len(left), np.int64)
        while room:
            rest = left - drawn
            more = np.minimum(random.multinomial(room, rest / rest.sum()), rest)
            drawn += more
            room -= int(more.sum())
        out += [(shard, i, int(slots[i] - left[i]), int(n)) for i, n in enumerate(drawn) if n]
        left -= drawn
    return out


def permutation(n: int, seed: int) -> list[int]:
    """Numbers that define a permutation of range(n) for ``permuted``: three
    factors prime to n, three steps, and n's highest power of two."""
    random = np.random.default_rng(seed)
    factors = []
    while len(factors) < 3:
        factor = int(random.integers(1, 1 << 20))
        if gcd(factor, n) == 1:
            factors.append(factor)
    return factors + [int(x) for x in random.integers(0, n, 3)] + [1 << (n.bit_length() - 1)]


def permuted(x: Column, n: Column, keys: Column) -> Column:
    """Place of ``x`` in the permutation of range(n): multiplications modulo
    n, with the bits of the numbers below n's highest power of two mixed in
    between.  Exact for n up to 2**42."""
    for k in range(3):
        x = F.pmod(x * keys[k] + keys[k + 3], n)
        if k < 2:
            x = F.when(x < keys[6], x.bitwiseXOR(F.shiftright(x, 3)).bitwiseXOR(F.shiftright(x, 7))).otherwise(x)
    return x


class Mix:
    """A mix of ``docs`` (``doc_id``, ``text``, ``source``).

    Sources in the order of their names' code points, the null source last,
    weigh ``weights`` in turn, and give ``share`` times all words, but no
    more than ``most`` times their own.  Reruns draw alike.  Texts without
    words add nothing; repeated rows count as often as they stand there.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                 block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 7):
        spark = docs.sparkSession
        self.block_words = block_words
        self.docs = docs.select("doc_id", "source", "text")
        self.sizes = materialize(self._sized().drop("text"))
        rows = self.sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
        rows.sort(key=lambda r: (r.source is None, r.source or ""))
        sizes = [r["size"] for r in rows]
        wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))], share, most)
        blocks = [-(-size // block_words) for size in sizes]
        slots = [min(int(most * n), round(want * n / size)) if size else 0 for want, n, size in zip(wanted, blocks, sizes)]
        self.sources = broadcast_small(spark.createDataFrame(
            [(r.source, i, -(-r.docs // BUCKET_DOCS), r["size"], wanted[i], max(1, blocks[i]),
              permutation(max(1, blocks[i]), seed + i)) for i, r in enumerate(rows)],
            "name string, source_no int, buckets long, source_size long, target double, n_blocks long, keys array<long>"))
        # Enough tasks for the slots; they come from a few rows, so nothing else tells Spark.
        self.slot_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(slots) // 1_000_000)
        self.plan = spark.createDataFrame(draw_shards(slots, shards, seed),
                                          "shard int, source_no int, first long, slots long")

    def _sized(self) -> DataFrame:
        return self.docs.select("doc_id", "source", "text", F.size(words_with_space("text")).cast("long").alias("size"),
                                F.xxhash64("doc_id", "text").alias("salt"))

    def _placed(self, docs: DataFrame) -> DataFrame:
        """Rows with ``source_no`` and ``start``, the place of their first word
        in their source's stream.  Words are numbered in buckets of documents."""
        def bucketed(rows):
            numbers = self.sources.select("name", "source_no", "buckets")
            return (rows.join(numbers, rows.source.eqNullSafe(F.col("name")))
                    .withColumn("bucket", F.pmod("salt", "buckets")).drop("name", "buckets"))

        sizes = bucketed(self.sizes).groupBy("source_no", "bucket").agg(F.sum("size").alias("words_in"))
        # Few rows: one for each BUCKET_DOCS documents.
        earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        offsets = sizes.select("source_no", "bucket", (F.sum("words_in").over(earlier) - F.col("words_in")).alias("offset"))
        in_bucket = (Window.partitionBy("source_no", "bucket").orderBy("salt", "doc_id")
                     .rowsBetween(Window.unboundedPreceding, 0))
        return (bucketed(docs).withColumn("before", F.sum("size").over(in_bucket) - F.col("size"))
                .join(offsets, ["source_no", "bucket"])
                .withColumn("start", F.col("offset") + F.col("before")).drop("bucket", "before", "offset", "salt"))

    def slots(self) -> DataFrame:
        """Every slot of the mix: ``shard``, ``position`` (order in the shard),
        ``source_no`` and ``block``, the index of the block that fills it."""
        runs = self.plan.selectExpr("*", f"explode(sequence(0L, (slots - 1) div {SLOT_RUN})) as run")
        numbers = runs.repartition(self.slot_tasks, "shard", "source_no", "run").selectExpr(
            "shard", "source_no",
            f"explode(sequence(first + run * {SLOT_RUN}, first + least(slots, (run + 1) * {SLOT_RUN}) - 1)) as number")
        n = F.col("n_blocks")
        return numbers.join(self.sources.select("source_no", "n_blocks", "keys"), "source_no").select(
            "shard", F.xxhash64("source_no", "number").alias("position"), "source_no",
            permuted(F.pmod("number", n), n, F.col("keys")).alias("block"))

    def _blocks_of(self) -> str:
        return f"sequence(start div {self.block_words}, (start + size - 1) div {self.block_words})"

    def _words_in(self, block: Column) -> Column:
        """Words that a document has in a block."""
        start, size = F.col("start"), self.block_words
        return F.least(start + F.col("size"), (block + 1) * size) - F.greatest(start, block * size)

    def taken(self) -> DataFrame:
        """For each row of the documents: ``doc_id``, ``size`` in words,
        ``source_size``, ``target`` of the source, and the words ``taken``,
        repeats counted."""
        placed = materialize(self._placed(self.sizes))
        pieces = (placed.where("size > 0").selectExpr("*", f"explode({self._blocks_of()}) as block")
                  .select("source_no", "start", "block", self._words_in(F.col("block")).alias("n_words")))
        taken = (pieces.join(self.slots().select("source_no", "block"), ["source_no", "block"])
                 .groupBy("source_no", "start").agg(F.sum("n_words").alias("taken")))
        totals = self.sources.select("source_no", "source_size", "target")
        # An empty text starts where the next one does, but takes nothing.
        return (placed.join(taken, ["source_no", "start"], "left").join(totals, "source_no")
                .select("doc_id", "size", "source_size", "target",
                        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken")))

    def blocks(self) -> DataFrame:
        """The mix itself, one row per slot: ``shard``, ``position``,
        ``source``, ``n_words``, ``doc_ids`` and ``text``.  White space stays
        as in the documents; an empty line parts two documents in a block."""
        def cut(words: Column) -> Column:
            return F.transform(F.expr(self._blocks_of()), lambda b: F.struct(
                b.alias("block"), self._words_in(b).cast("int").alias("n_words"), F.array_join(F.slice(
                    words, (F.greatest("start", b * self.block_words) - F.col("start") + 1).cast("int"),
                    self._words_in(b).cast("int")), "").alias("text")))

        # Texts are shuffled whole, as a list of words takes several times their
        # room.  The outer list holds one text's words, so they are split only once.
        pieces = self._placed(self._sized()).where("size > 0").select(
            "doc_id", "source", "source_no", "start", F.explode(F.flatten(F.transform(F.array(words_with_space("text")), cut))).alias("piece"))
        blocks = (pieces.groupBy("source_no", F.col("piece.block").alias("block"))
                  .agg(F.first("source").alias("source"), F.sum("piece.n_words").alias("n_words"),
                       F.sort_array(F.collect_list(F.struct("start", "doc_id", "piece.text"))).alias("parts")))
        return (self.slots().join(blocks, ["source_no", "block"])
                .select("shard", "position", "source", "n_words", F.col("parts.doc_id").alias("doc_ids"),
                        F.array_join("parts.text", "\n\n").alias("text")))
