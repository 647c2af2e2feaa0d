"""Near-duplicate documents: groups linked by the Jaccard similarity of their
word n-grams, found exactly.

1. Each text becomes a sorted array of distinct n-gram hashes.
2. The hash range is cut into more parts than two similar sets can differ
   in elements and leave empty, so two similar sets agree on a part that has
   elements.  The hash of each such part is a key.  The number of parts
   follows the set's size band, and a set also emits the keys of each higher
   band in which similar sets can lie.  Sets with more empty parts than
   planned, mostly tiny ones, add pairs of their smallest hashes as keys.
3. Sets that share a key are compared by hashed bitmaps, whose bit counts
   bound the overlap from above.  What passes forms candidate groups.  Bitmaps
   grow with the sets, so they tell long texts apart as well as short ones.
4. In candidate groups the sorted arrays themselves are intersected, for
   pairs that pass the bound and aren't connected yet.
5. Linked sets form components, however many copies each set has.

Steps 3 and 4 work on tiles: pairs of blocks of a group, bounded in sets and
in elements.

Copies of one set are compared once.  A tile returns the links of a spanning
forest, never all pairs of a group.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.llm.graph import connected_components
from pricewatch.llm.words import gram_hashes, hash_words, mix
from pricewatch.session import broadcast_small, materialize, prepare_python

# Sets, and elements of 8 bytes in them, that are compared in one task at a
# time: two blocks of half these numbers.
TILE_SETS = 4096
TILE_SHINGLES = 8_000_000
# Most candidate sets, of 24 bytes each, that are broadcast.
BROADCAST_SETS = 100_000
# Least similarity for which parts hold enough elements to tell sets apart.
LEAST_PERCENT = 75
# Ratio of the largest to the smallest set size of a band.
BAND_RATIO = 1.5
BAND_STARTS = [math.ceil(BAND_RATIO**k) for k in range(90)]


def most_apart(total, percent: int):
    """Most elements in which two sets can differ whose sizes add up to
    ``total`` (a number or an array) and whose Jaccard similarity is
    ``percent`` or more."""
    shared = -(-percent * total // (100 + percent))
    return total - 2 * shared


@lru_cache(maxsize=1024)
def band_parts(band: int, percent: int) -> tuple[int, int]:
    """(parts, spare) of a band.  Two similar sets that meet in it agree on
    more than ``spare`` parts, so on one with elements unless both have more
    than ``spare`` empty parts."""
    largest = BAND_STARTS[band + 1] - 1
    smallest = -(-percent * BAND_STARTS[band] // 100)
    apart = max(most_apart(2 * largest, percent), most_apart(2 * largest - 1, percent))
    for spare in range(apart + 2):
        parts = apart + 1 + spare
        empty = parts * (1 - 1 / parts) ** smallest
        if spare >= empty + 4 * math.sqrt(empty):
            break
    return parts, spare


def prefix_pairs(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of all pairs among the smallest elements of a set.  The two
    smallest elements that similar sets share are always among them."""
    first = grams[: len(grams) - -(-percent * len(grams) // 100) + 2]
    i, j = np.triu_indices(len(first), 1)
    return mix(mix(first[i]) + first[j])


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one sorted set of hashes; similar sets share at least one."""
    keys, sparse = [], False
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams), out=sums[1:])
    band = bisect_right(BAND_STARTS, len(grams)) - 1
    while 100 * len(grams) >= percent * BAND_STARTS[band]:
        parts, spare = band_parts(band, percent)
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)
        cuts = np.concatenate(([0], np.searchsorted(grams, edges), [len(grams)]))
        names = mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40))
        filled = cuts[1:] > cuts[:-1]
        keys.append(mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ names)[filled])
        sparse |= parts - int(filled.sum()) > spare
        band += 1
    if sparse:
        keys.append(prefix_pairs(grams, percent))
    return np.concatenate(keys)


def bitmap(grams: np.ndarray) -> bytes:
    """Bits of a set, two to four for each element: each tells whether an odd
    number of elements hash to it, so two bitmaps of one length differ in no
    more bits than their sets do in elements."""
    bits = 1 << max(6, (2 * len(grams) - 1).bit_length())
    odd = np.bincount((mix(grams) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def by_length(bitmaps: list[bytes]) -> list[tuple[int, np.ndarray]]:
    """Runs of bitmaps of one length, which only rises: the place of the first
    of each run, and all of the run as rows."""
    lengths = np.array([len(b) for b in bitmaps])
    first = np.flatnonzero(np.diff(lengths, prepend=0)).tolist()
    return [(a, np.frombuffer(b"".join(bitmaps[a:b]), np.uint64).reshape(b - a, -1)) for a, b in zip(first, first[1:] + [len(bitmaps)])]


def bits_apart(runs: list[tuple[int, np.ndarray]], i: int, low: int) -> np.ndarray:
    """In how many bits set ``i`` differs from each set from ``low`` up to it.
    A bitmap shrinks to half its length by adding its halves without carry."""
    own, found = None, []
    for start, rows in reversed(runs):
        if start > i:
            continue
        own = rows[i - start] if own is None else own
        while len(own) > rows.shape[1]:
            own = own[: len(own) // 2] ^ own[len(own) // 2 :]
        found.append(np.bitwise_count(rows[max(0, low - start) : i - start] ^ own).sum(axis=1, dtype=np.int64))
        if start <= low:
            break
    return np.concatenate(found[::-1])


def text_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``n``-word shingles of each text, A-Z in
    lower case; a shorter text is one shingle, one without words has none."""
    words = hash_words(column, lower=True)
    return [np.unique(gram_hashes(part, min(n, len(part)))) if len(part) else part
            for part in (words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:]))]


def set_id(grams: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    with np.errstate(over="ignore"):
        return int(mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams)))[0].astype(np.int64))


def _describe(batches, n: int):
    for batch in batches:
        sets = text_sets(batch.column("text"), n)
        yield pa.record_batch({
            "row_key": batch.column("row_key"), "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
            "bits": pa.array([bitmap(s) if len(s) else None for s in sets], pa.binary()),
        })


def _keys(batches, n: int, percent: int):
    """Keys of each different set of a task; copies add none."""
    seen: set[int] = set()
    for batch in batches:
        found = {set_id(s): s for s in text_sets(batch.column("text"), n) if len(s)}
        ids = [i for i in found if i not in seen]
        seen.update(ids)
        keys = [part_keys(found[i], percent) for i in ids]
        ends = np.cumsum([0] + [len(k) for k in keys])
        flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
        yield pa.record_batch({"set_id": pa.array(ids, pa.int64()),
                               "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))})


def _candidate_sets(batches, n: int):
    for batch in batches:
        sets = text_sets(batch.column("text"), n)
        ids = [set_id(s) if len(s) else None for s in sets]
        # A row whose key collides with another row's has an unexpected set.
        keep = [i for i, (a, b) in enumerate(zip(ids, batch.column("set_id").to_pylist())) if a == b]
        yield pa.record_batch({
            "component": batch.column("component").take(pa.array(keep, pa.int64())),
            "set_id": pa.array([ids[i] for i in keep], pa.int64()),
            "n_shingles": pa.array([len(sets[i]) for i in keep], pa.int64()),
            "bits": pa.array([bitmap(sets[i]) for i in keep], pa.binary()),
            "grams": pa.array([sets[i].tobytes() for i in keep], pa.binary()),
        })


def spanning_links(sizes: np.ndarray, bitmaps: list[bytes], percent: int, similar=None) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets which links connect: a
    spanning forest.  Sets come by rising size, each with its bitmap.
    Two are linked if their bitmaps allow it and ``similar(i, j)`` holds."""
    group, links, runs = np.arange(len(sizes)), [], by_length(bitmaps)
    for i in range(1, len(sizes)):
        low = int(np.searchsorted(sizes[:i], -(-percent * sizes[i] // 100)))
        differ = bits_apart(runs, i, low)
        near = np.flatnonzero(differ <= most_apart(sizes[low:i] + sizes[i], percent)) + low
        near = near[np.argsort(differ[near - low], kind="stable")]
        while len(near):
            j = int(near[0])
            if similar is None or similar(i, j):
                links.append((i, j))
                group[group == group[j]] = group[i]
                near = near[group[near] != group[i]]
            else:
                near = near[1:]
    return links


def compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Links of a tile of sets: by their elements if it has ``grams``, or else
    by their bitmaps alone."""
    ids, first = np.unique(tile.column("set_id").to_numpy(), return_index=True)
    sizes = tile.column("n_shingles").to_numpy()[first]
    order = np.argsort(sizes, kind="stable")
    ids, first, sizes = ids[order], first[order], sizes[order]
    bitmaps = tile.column("bits").take(pa.array(first)).to_pylist()
    similar = None
    if "grams" in tile.column_names:
        sets = [np.frombuffer(g, np.uint64) for g in tile.column("grams").take(pa.array(first)).to_pylist()]

        def similar(i: int, j: int) -> bool:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            return 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared)

    pairs = np.array(spanning_links(sizes, bitmaps, percent, similar), np.int64).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def tile_links(rows: DataFrame, percent: int, tile_sets: int) -> DataFrame:
    """Links within each ``component`` of ``rows`` of sets.  A component of up
    to half a tile is one tile; a larger one is cut into blocks, and each
    pair of blocks is a tile."""
    halves = F.greatest(F.count("*") / (tile_sets // 2), F.sum("n_shingles") / (TILE_SHINGLES // 2))
    sizes = rows.groupBy("component").agg(F.ceil(halves).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != block))
    tiles = (rows.join(sizes, "component").withColumn("other", F.explode(others))
             .withColumns({"i": F.least(block, "other"), "j": F.greatest(block, "other")}).drop("blocks", "other"))

    def compare(tile: pa.Table) -> pa.Table:
        return compare_tile(tile, percent)

    return tiles.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, tile_sets: int = TILE_SETS) -> DataFrame:
    """The group of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``row_key`` (hash of id and text), ``doc_id``, ``n_shingles``,
    ``component_id``: the smallest ``doc_id`` that the row reaches by links
    between texts that share at least ``percent`` of all their shingles of
    ``n`` words, and ``first_key``, the ``row_key`` of the row with that id.
    Texts without words link with nothing.  Rows without an id take part; a
    group of only such rows has a null ``component_id``.  Repeated rows are in
    one group.  ``percent`` is ``LEAST_PERCENT`` or more.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must lie between {LEAST_PERCENT} and 100, not {percent}")
    spark = docs.sparkSession
    prepare_python(spark)
    id_type = dict(docs.dtypes)["doc_id"]
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    found = materialize(docs.mapInArrow(
        partial(_describe, n=n), f"row_key long, doc_id {id_type}, n_shingles long, set_id long, bits binary"))

    # Each set meets the others of its keys under the smallest set of the key.  Keys
    # take more room than the texts, so they are shuffled once and never stored.
    keyed = docs.select("text").mapInArrow(partial(_keys, n=n, percent=percent), "set_id long, keys array<long>").select(
        "set_id", F.explode("keys").alias("key"))
    same_key = Window.partitionBy("key")
    met = (keyed.withColumns({"component": F.min("set_id").over(same_key), "last": F.max("set_id").over(same_key)})
           .where("component < last").select("component", "set_id").distinct())
    one_row = found.where("set_id is not null").groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    by_bits = (found.select("row_key", "set_id", "n_shingles", "bits").join(one_row, ["row_key", "set_id"])
               .dropDuplicates(["set_id"]).drop("row_key"))
    candidates = connected_components(tile_links(materialize(met).join(by_bits, "set_id"), percent, tile_sets))

    # Up to so many rows (a few MB) go to the texts; beyond, both are shuffled.
    chosen = broadcast_small(materialize(one_row.join(candidates.withColumnRenamed("node", "set_id"), "set_id")), BROADCAST_SETS)
    sets = docs.select("row_key", "text").join(chosen, "row_key").mapInArrow(
        partial(_candidate_sets, n=n), "component long, set_id long, n_shingles long, bits binary, grams binary")
    groups = connected_components(tile_links(materialize(sets), percent, tile_sets)).withColumnRenamed("node", "set_id")

    # A text without words is a group of its own.
    rows = (found.drop("bits").join(groups, "set_id", "left")
            .withColumn("group", F.struct(F.col("set_id").isNull(), F.coalesce("component", "set_id", "row_key"))))
    first = rows.groupBy("group").agg(
        F.min("doc_id").alias("component_id"),
        F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first_key"))
    return rows.join(first, "group").select("row_key", "doc_id", "n_shingles", "component_id", "first_key")


def one_per_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the
    smallest id.

    Columns stay as they are.  Of several rows with that id, and in a group
    without ids, the one with the smallest hash of id and text stays; of
    repeated rows, one.
    """
    groups = materialize(near_duplicates(docs, n, percent).select("row_key", "first_key"))
    packed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct(*docs.columns).alias("doc"))
    # Both lists are short next to the texts, which then need no shuffle.
    repeated = materialize(groups.where("row_key = first_key").groupBy("row_key").count().where("count > 1").select("row_key"))
    gone = materialize(groups.where("row_key != first_key").select("row_key").unionByName(repeated).distinct())
    once = packed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return packed.join(gone, "row_key", "left_anti").unionByName(once).select("doc.*")
