"""Budgeting model requests: token counts and token-bounded chunks.

A model request must fit a token budget, so documents are measured in the
model's tokens, per document and per line.  One Arrow step counts both and says
which lines go together; texts are cut and joined by DataFrame functions on the
row that has them, so no text is copied or stored on the way.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.session import prepare_python, spread

BUDGET = 5800

# A tokenizer file (``Tokenizer.from_file``) that every executor has, or a function that counts a text's tokens.
Tokens = str | Callable[[str], int]

COUNTED = "n_tokens int, line_tokens array<int>, chunks array<struct<first int, lines int, n_tokens int>>"


def default_tokenizer() -> str:
    """The byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name a tokenizer file, or a folder that has byte_bpe_50k.json in TOKENIZER_DIR")
    return os.path.join(folder, "byte_bpe_50k.json")


# White space and the visible characters behind it, by Unicode's White_Space (which leaves out \x1c to \x1f).
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# Counted words that a task remembers, and the longest of them.
WORDS_KEPT, LONGEST_KEPT = 500_000, 100


class WordCounter:
    """Token counts of texts by a tokenizer none of whose tokens goes on from a
    visible character to white space, so words are counted apart, once each."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.sizes: dict[str, int] = {}

    @staticmethod
    def fits(tokenizer) -> bool:
        split = tokenizer.pre_tokenizer
        return (type(split).__name__ == "ByteLevel" and split.use_regex and not split.add_prefix_space
                and tokenizer.normalizer is None and tokenizer.truncation is None and tokenizer.padding is None
                and all(token.special for token in tokenizer.get_added_tokens_decoder().values()))

    def __call__(self, texts: list[str]) -> list[int]:
        words = [WORD.findall(text) for text in texts]
        if len(self.sizes) > WORDS_KEPT:
            self.sizes.clear()
        new = [word for word in set().union(*words) if word not in self.sizes]
        self.sizes.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        found = [sum(map(self.sizes.__getitem__, parts)) for parts in words]
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self.sizes[word]
        return found


@lru_cache(maxsize=2)
def _counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of each of several texts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    if WordCounter.fits(tokenizer):
        return WordCounter(tokenizer)
    # Markup repeats many lines.
    count = lru_cache(maxsize=100_000)(lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids))
    return lambda texts: [count(text) for text in texts]


def packed(line_tokens: list[int], budget: int) -> list[tuple[int, int, int]]:
    """(first line, lines, tokens) of chunks filled line after line; a line
    that would overflow a chunk opens the next one."""
    chunks: list[list[int]] = []
    for line, n in enumerate(line_tokens):
        if chunks and chunks[-1][2] + n <= budget:
            chunks[-1][1] += 1
            chunks[-1][2] += n
        else:
            chunks.append([line, 1, n])
    return [tuple(chunk) for chunk in chunks]


def _counted(docs: DataFrame, tokenizer: Tokens | None, budget: int, copies: bool) -> DataFrame:
    """``docs`` with their tokens and the chunks of their lines."""
    prepare_python(docs.sparkSession)
    tokenizer = tokenizer or default_tokenizer()
    docs = docs.select("doc_key", "spider", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer) if isinstance(tokenizer, str) else lambda texts: [tokenizer(text) for text in texts]
        kinds = (pa.int32(), pa.list_(pa.int32()), pa.list_(pa.struct([(name, pa.int32()) for name in ("first", "lines", "n_tokens")])))
        seen: set[str | None] = set()
        for batch in batches:
            if copies:  # all of a document's are in this task
                new = [i for i, key in enumerate(batch.column("doc_key").to_pylist()) if not (key in seen or seen.add(key))]
                batch = batch.take(pa.array(new, pa.int64()))
            rows = []
            for text in batch.column("content").to_pylist():
                if text is None:
                    rows.append((None, None, None))
                    continue
                total, *lines = count([text, *text.split("\n")])
                rows.append((total, lines, [dict(zip(("first", "lines", "n_tokens"), c)) for c in packed(lines, budget)]))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else ((),) * 3, kinds)]
            yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, "n_tokens", "line_tokens", "chunks"])

    return spread(docs, "doc_key").mapInArrow(run, f"doc_key string, spider string, content string, {COUNTED}")


def count_tokens(docs: DataFrame, tokenizer: Tokens | None = None, copies: bool = False) -> DataFrame:
    """Per document (``doc_key, spider, content``): total tokens, line count
    and tokens per line.  With ``copies``, rows of one ``doc_key`` are copies,
    of which one is counted."""
    return _counted(docs, tokenizer, BUDGET, copies).select("doc_key", "spider", "n_tokens", "line_tokens", F.size("line_tokens").alias("n_lines"))


def chunk_by_tokens(docs: DataFrame, tokenizer: Tokens | None = None, budget: int = BUDGET, copies: bool = False) -> DataFrame:
    """Each document's lines packed greedily into chunks within ``budget``.

    A document within budget is one unchanged chunk.  Otherwise lines are
    added to the current chunk until the next one would overflow it, which
    then opens a new chunk; line breaks are dropped and a line longer than
    the budget is never split (it becomes a chunk of its own).  No chunk is
    empty.  ``copies`` is as for ``count_tokens``.
    """
    lines = F.col("lines")
    parts = F.transform("chunks", lambda c: F.struct(
        F.array_join(F.slice(lines, c["first"] + 1, c["lines"]), "").alias("text"), c["n_tokens"].alias("n_tokens")))
    whole = F.array(F.struct(F.col("content").alias("text"), "n_tokens"))
    found = _counted(docs, tokenizer, budget, copies).withColumn("lines", F.split("content", "\n")).select(
        "doc_key", F.filter(F.when(F.col("n_tokens") <= budget, whole).otherwise(parts), lambda c: c["text"] != "").alias("found"))
    return found.select("doc_key", F.posexplode("found").alias("chunk_no", "chunk")).select("doc_key", "chunk_no", "chunk.*")
