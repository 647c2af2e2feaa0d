"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the words that tell toxic from other examples.
For each document an inverted index finds the examples of highest cosine,
exactly: examples lie in blocks, each term has its largest weight in each
block, and blocks whose bound can't reach the results so far are skipped.
The neighbours' votes, weighted by similarity, are calibrated on the examples
themselves, each scored by the others.

The labelled examples are a bounded sample; word counts for the weights cover
all documents, and every document is scored by its whole text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.words import PUNCTUATION, hash_words
from pricewatch.session import prepare_python

# Labelled examples of each class, and words that the index knows at most.
EXAMPLES = 2_000
TERMS = 4_096
# A word is kept if its share differs between the classes by so many standard errors.
LEAST_Z = 4.5
NEIGHBOURS = 15
BLOCK = 64


def word_counts(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, count) for each different word of each text; with sorted
    ``known`` hashes only those, given by their place."""
    words = hash_words(column, lower=True, separators=PUNCTUATION)
    text = np.repeat(np.arange(len(column)), np.diff(words.first))
    if known is None:
        known, term = np.unique(words.hashes, return_inverse=True)
        pairs, counts = np.unique(text * len(known) + term, return_counts=True)
        return pairs // max(1, len(known)), known[pairs % max(1, len(known))], counts
    if not len(known):
        return text[:0], text[:0], text[:0]
    term = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    hit = known[term] == words.hashes
    pairs, counts = np.unique(text[hit] * len(known) + term[hit], return_counts=True)
    return pairs // len(known), pairs % len(known), counts


def telling_words(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Sorted hashes of the words whose share of texts differs most surely
    between toxic and other examples."""
    text, word, _ = word_counts(texts)
    known, term = np.unique(word, return_inverse=True)
    total = np.bincount(term, minlength=len(known))
    with_toxic = np.bincount(term[toxic[text]], minlength=len(known))
    n, m = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    share = total / (n + m)
    error = np.sqrt(np.maximum(share * (1 - share), 1 / (n + m)) * (1 / n + 1 / m))
    z = np.abs(with_toxic / n - (total - with_toxic) / m) / error
    best = np.argsort(-z, kind="stable")[:TERMS]
    return np.sort(known[best[z[best] >= LEAST_Z]])


class BlockMaxIndex:
    """Examples as unit vectors, in blocks with the largest weight per term."""

    def __init__(self, vectors: np.ndarray):
        # Neighbours in one block share their strongest word, which keeps bounds tight.
        self.order = np.lexsort((-vectors.max(axis=1), vectors.argmax(axis=1))) if vectors.size else np.arange(len(vectors))
        blocks = -(-len(vectors) // BLOCK)
        padded = np.zeros((blocks * BLOCK, vectors.shape[1]), np.float32)
        padded[: len(vectors)] = vectors[self.order]
        self.weights = np.ascontiguousarray(padded.reshape(blocks, BLOCK, -1).transpose(2, 0, 1))
        self.largest = self.weights.max(axis=2)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest positive cosine, and their cosines;
        of equal ones those that come first in the index."""
        bounds = weights @ self.largest[terms]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.float32)
        step = 4
        for a in range(0, len(order), step):
            if len(scores) == k and bounds[order[a]] < scores[-1]:
                break
            part = order[a : a + step]
            found = np.tensordot(weights, self.weights[terms[:, None], part[None, :]], 1).ravel()
            places = np.concatenate([places, (part[:, None] * BLOCK + np.arange(BLOCK)).ravel()])
            scores = np.concatenate([scores, found])
            best = np.lexsort((places, -scores))[:k]
            best = best[scores[best] > 0]
            places, scores = places[best], scores[best]
        return self.order[places], scores


class Examples:
    """Labelled examples, ready to score texts."""

    def __init__(self, ids: list[str], texts: pa.Array, toxic: np.ndarray, class_weight: tuple[float, float],
                 known: np.ndarray, documents: np.ndarray, n_documents: int):
        self.ids, self.toxic, self.known = ids, toxic, known
        self.idf = np.log((1 + n_documents) / (1 + documents)).astype(np.float32) + np.float32(0.1)
        self.weight = np.where(toxic, class_weight[1], class_weight[0])
        vectors = np.zeros((len(ids), len(known)), np.float32)
        for i, terms, weights in self._vectors(texts):
            vectors[i, terms] = weights
        self.index = BlockMaxIndex(vectors)
        none = ~vectors.any(axis=1)
        self.without_words = self._share(none) if none.any() else self._share(~none)
        # Each example by its neighbours other than itself.
        some = np.flatnonzero(~none)
        votes = np.zeros(len(some))
        for row, i in enumerate(some):
            terms = np.flatnonzero(vectors[i])
            near, cosine = self.index.nearest(terms, vectors[i, terms], NEIGHBOURS + 1)
            votes[row] = self._vote(near[near != i], cosine[near != i])
        self.line = calibration(votes, toxic[some], self.weight[some])

    def _share(self, rows: np.ndarray) -> float:
        total = self.weight[rows].sum()
        return float(self.weight[rows & self.toxic].sum() / total) if total else 0.0

    def _vectors(self, texts: pa.Array):
        text, term, count = word_counts(texts, self.known)
        weight = (1 + np.log(count)).astype(np.float32) * self.idf[term]
        cuts = np.searchsorted(text, np.arange(len(texts) + 1))
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a:
                yield i, term[a:b], weight[a:b] / np.sqrt((weight[a:b] ** 2).sum())

    def _vote(self, near: np.ndarray, cosine: np.ndarray) -> float:
        weight = self.weight[near] * cosine**2
        return float(weight[self.toxic[near]].sum() / weight.sum()) if len(near) else self.without_words

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Probability that each text is toxic, and its nearest examples."""
        scores, evidence = np.full(len(texts), self.without_words), [[] for _ in range(len(texts))]
        for i, terms, weights in self._vectors(texts):
            near, cosine = self.index.nearest(terms, weights, NEIGHBOURS)
            a, b = self.line
            scores[i] = 1 / (1 + np.exp(-(a + b * self._vote(near, cosine))))
            evidence[i] = [self.ids[j] for j in near[:3]]
        return scores, evidence


def calibration(votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve from vote to probability."""
    line = np.array([-2.0, 4.0])
    if not len(votes):
        return tuple(line)
    x = np.stack([np.ones(len(votes)), votes], 1)
    weight = weight / weight.mean()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        # A weak pull to the first guess keeps separable classes finite.
        slope = x.T @ (weight * (toxic - p)) - 0.1 * (line - [-2.0, 4.0])
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        line = line + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(line[0]), float(max(0.0, line[1]))


def _count_documents(batches, known):
    known = known.value
    total = np.zeros(len(known), np.int64)
    rows = 0
    for batch in batches:
        _, term, _ = word_counts(batch.column("text"), known)
        total += np.bincount(term, minlength=len(known))
        rows += len(batch)
    yield pa.record_batch({"term": pa.array([*range(len(known)), -1], pa.int32()), "documents": pa.array([*total, rows], pa.int64())})


def _score(batches, examples):
    examples = examples.value
    for batch in batches:
        scores, evidence = examples.score(batch.column("text"))
        yield pa.record_batch({"doc": batch.column("doc"), "score": pa.array(scores, pa.float64()),
                               "evidence": pa.array(evidence, pa.list_(pa.string()))})


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``score``, the probability that the
    text is toxic, and ``evidence``, the ids of the nearest examples; columns
    so named are replaced.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; null is no label).  Some
    ``examples`` documents of each class are used, chosen by a hash.  Texts
    without a telling word, null and empty ones too, get the share of toxic
    examples among such texts.  Without labels all scores are 0.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    columns = [c for c in docs.columns if c not in ("score", "evidence")]
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic")).distinct()
    sizes = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    chance = F.when(F.col("toxic"), examples / sizes.get(True, 1)).otherwise(examples / sizes.get(False, 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20) < chance)
    # The sample has some 2 * examples ids, so only their texts move.
    rows = docs.select(F.col("doc_id"), "text").join(F.broadcast(sample), "doc_id").select(
        F.col("doc_id").cast("string").alias("id"), "text", "toxic").collect() if sizes else []
    rows.sort(key=lambda r: (r.id, r.text or "", r.toxic))
    if not rows:
        return docs.select(*columns, F.lit(0.0).alias("score"), F.array().cast("array<string>").alias("evidence"))
    texts, toxic = pa.array([r.text for r in rows], pa.string()), np.array([r.toxic for r in rows], bool)
    known = telling_words(texts, toxic)
    counts = docs.select("text").mapInArrow(
        partial(_count_documents, known=spark.sparkContext.broadcast(known)), "term int, documents long")
    documents = np.zeros(len(known) + 1, np.int64)
    for row in counts.groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        documents[row.term] = row.documents
    weight = tuple(sizes.get(c, 0) / max(1, int((toxic == c).sum())) for c in (False, True))
    model = Examples([r.id for r in rows], texts, toxic, weight, known, documents[:-1], int(documents[-1]))
    packed = docs.select(F.struct(*columns).alias("doc"), "text")
    schema = packed.select("doc", F.lit(0.0).alias("score"), F.array(F.lit("")).alias("evidence")).schema
    found = packed.mapInArrow(partial(_score, examples=spark.sparkContext.broadcast(model)), schema)
    return found.select(*[F.col("doc")[c].alias(c) for c in columns], "score", "evidence")
