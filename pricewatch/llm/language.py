"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur somewhere in a
reference text of a language; the language that needs the fewest phrases for
the text's length wins.  A suffix automaton of each reference, as a dense
table, follows one byte a step.  Whole texts are cut into segments that
advance together, so a step is one array operation for thousands of segments.

Reference texts are a bounded sample of the labelled documents; everything
else covers all rows and whole texts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.words import text_bytes
from pricewatch.session import prepare_python

# Characters of labelled text that represent one language.
REFERENCE_CHARS = 30_000
# Bytes parsed from one start; each segment costs one phrase at most.
SEGMENT = 512
# Bytes whose segments advance together.
SPAN = 1 << 22


# ASCII letters and all bytes of other characters.
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def letters_only(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of all texts and where each begins, every run of
    white space, digits and punctuation made one space."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    letter = LETTERS[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    place = np.concatenate(([0], np.cumsum(keep)))
    return np.where(letter, data, np.uint8(32))[keep], place[offsets]


class Automaton:
    """All substrings of a text.  ``table[state, letter]`` is the next state,
    or 0, the start state, which no letter leads to, if there is none."""

    def __init__(self, text: np.ndarray, letter: np.ndarray, n_letters: int):
        arrows, link, length = [{}], [-1], [0]
        last = 0
        for c in letter[text].tolist():
            new = len(arrows)
            arrows.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and c not in arrows[at]:
                arrows[at][c] = new
                at = link[at]
            if at >= 0:
                target = arrows[at][c]
                if length[at] + 1 == length[target]:
                    link[new] = target
                else:
                    twin = len(arrows)
                    arrows.append(dict(arrows[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    link[target] = link[new] = twin
                    while at >= 0 and arrows[at].get(c) == target:
                        arrows[at][c] = twin
                        at = link[at]
            last = new
        self.table = np.zeros((len(arrows), n_letters), np.int32)
        for state, out in enumerate(arrows):
            self.table[state, list(out)] = list(out.values())

    def phrases(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Longest-match phrases in each row of ``letters``; rows are padded
        to one width and sorted by falling length."""
        state = np.zeros(len(lengths), np.int32)
        count = np.zeros(len(lengths), np.int32)
        flat, width = self.table.ravel(), self.table.shape[1]
        running = np.searchsorted(-lengths, -np.arange(1, letters.shape[0] + 1), "right")
        for step, n in enumerate(running):
            now = letters[step, :n]
            after = flat[state[:n] * width + now]
            # No such phrase: a new one begins with this letter.
            ended = after == 0
            count[:n] += ended
            state[:n] = np.where(ended, flat[now], after)
        return count


class Languages:
    """Automata of the reference texts of all languages."""

    def __init__(self, references: dict[str, str]):
        self.names = sorted(references)
        texts = [letters_only(pa.array([references[name]]))[0] for name in self.names]
        used = np.unique(np.concatenate(texts)) if texts else np.zeros(0, np.uint8)
        # Letter 0 stands for bytes that no reference has.
        self.letter = np.zeros(256, np.int32)
        self.letter[used] = np.arange(1, len(used) + 1)
        self.automata = [Automaton(text, self.letter, len(used) + 1) for text in texts]

    def phrase_counts(self, column: pa.Array) -> np.ndarray:
        """Phrases of each text (row) by each language (column)."""
        data, offsets = letters_only(column)
        out = np.zeros((len(column), len(self.names)), np.int64)
        lengths = np.diff(offsets)
        parts = -(-lengths // SEGMENT)
        text = np.repeat(np.arange(len(lengths)), parts)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * SEGMENT
        size = np.minimum(SEGMENT, lengths[text] - start)
        start += offsets[text]
        for a in range(0, len(text), SPAN // SEGMENT):
            order = a + np.argsort(-size[a : a + SPAN // SEGMENT], kind="stable")
            places = start[order][None, :] + np.arange(size[order[0]])[:, None]
            letters = self.letter[data[np.minimum(places, len(data) - 1)]]
            for k, automaton in enumerate(self.automata):
                np.add.at(out[:, k], text[order], automaton.phrases(letters, size[order]))
        return out


def _predict(batches, languages):
    languages = languages.value
    for batch in batches:
        counts = languages.phrase_counts(batch.column("text")) + 1.0
        # Odds of a language fall with the phrases it needs beyond the best.
        share = (counts.min(axis=1, keepdims=True) / counts) ** 8
        share /= share.sum(axis=1, keepdims=True)
        best = counts.argmin(axis=1)
        known = batch.column("has_letter").to_numpy(zero_copy_only=False)
        yield pa.record_batch({
            "doc": batch.column("doc"),
            "lang_pred": pa.array([languages.names[i] if k else "und" for i, k in zip(best, known)], pa.string()),
            "score": pa.array(np.where(known, share.max(axis=1), 0.0)),
        })


def learn_languages(labelled: DataFrame, reference_chars: int = REFERENCE_CHARS) -> Languages:
    """References from ``labelled`` (``text``, ``lang``): for each language,
    different texts in the order of their hashes, until ``reference_chars``
    are full.  Rows without a language or letters teach nothing."""
    labelled = labelled.where("lang is not null and text rlike '\\\\p{L}'").select(
        "lang", "text", F.xxhash64("text").alias("place"))
    sizes = {row.lang: row["size"] for row in labelled.groupBy("lang").agg(F.sum(F.length("text")).alias("size")).collect()}
    references = {name: "" for name in sizes}
    if sizes:
        # Some twenty times what is needed, so that long texts leave no gap.
        chance = F.coalesce(*[F.when(F.col("lang") == name, F.lit(20.0 * reference_chars / size)) for name, size in sizes.items()])
        sample = labelled.where(F.pmod("place", F.lit(1 << 20)) / (1 << 20) < chance).dropDuplicates(["lang", "place"])
        for row in sample.orderBy("place").toLocalIterator():
            room = max(0, reference_chars - len(references[row.lang]))
            references[row.lang] += (row.text + "\n")[:room]
    return Languages({name: text for name, text in references.items() if text})


def identify_language(docs: DataFrame, labelled: DataFrame, reference_chars: int = REFERENCE_CHARS) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); input columns so
    named are replaced.

    Only ``text`` is judged.  A text that is null or has no letter is
    ``und`` with score 0, as is every text if nothing is labelled.
    """
    spark = docs.sparkSession
    languages = learn_languages(labelled, reference_chars)
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if not languages.names:
        return docs.select(*columns, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    prepare_python(spark)
    packed = docs.select(F.struct(*columns).alias("doc"), "text",
                         F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("has_letter"))
    schema = packed.select("doc", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    found = packed.mapInArrow(partial(_predict, languages=spark.sparkContext.broadcast(languages)), schema)
    return found.select(*[F.col("doc")[c].alias(c) for c in columns], "lang_pred", "score")
