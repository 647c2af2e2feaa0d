"""Finding the one closest item for a wording among a document's items."""

from __future__ import annotations

from collections import defaultdict
from math import log
from typing import NamedTuple

# Words that make an item a different product when only one side has them.
QUALIFIERS = frozenset(("fzn", "frozen", "fresh", "1pc", "organic", "conventional", "iqf", "bulk", "boxed"))
# What is left of a score when the qualifiers differ.
OTHER_PRODUCT = 0.5


class Item(NamedTuple):
    table_no: int
    table_name: str | None
    key: str


class Items:
    """Items (normalized texts with their tables), indexed by word.

    Two texts are as close as the weight of the words they share, in parts of the
    weight of all their words; rare words weigh more.  Equal closeness is settled
    by equal texts, then by the table whose name has most words of the wording,
    then by one that names its frequency, then by table order and text.
    """

    def __init__(self, items: list[Item]):
        self.items = items
        self.words = [frozenset(item.key.split()) for item in items]
        self.named = [frozenset((item.table_name or "").lower().split()) for item in items]
        self.holders: dict[str, list[int]] = defaultdict(list)
        for i, words in enumerate(self.words):
            for word in words:
                self.holders[word].append(i)
        self.compared = 0

    def weight(self, word: str) -> float:
        return log(1 + len(self.items) / max(1, len(self.holders.get(word, ()))))

    def _rank(self, i: int, key: str, words: frozenset[str], frequency: str) -> tuple:
        self.compared += 1
        shared = sum(self.weight(w) for w in sorted(words & self.words[i]))
        score = shared / (sum(self.weight(w) for w in sorted(words | self.words[i])) or 1.0)
        if words & QUALIFIERS != self.words[i] & QUALIFIERS:
            score *= OTHER_PRODUCT
        item = self.items[i]
        return (round(score, 9), item.key == key, len(words & self.named[i]), bool(frequency) and frequency in (item.table_name or "").lower(),
                -item.table_no, item.key)

    def closest(self, key: str, frequency: str = "") -> tuple[float, Item]:
        """The closest item and its score, from 0 (no word shared) to 1.

        Words are looked up from the heaviest on.  An item that shares only words
        not yet looked up can't score more than their part of the wording's
        weight, so the search ends once the best score is above that."""
        words = frozenset(key.split())
        order = sorted(words, key=lambda w: (-self.weight(w), w))
        total = left = sum(map(self.weight, order))
        best, seen = None, set()
        for word in order:
            if best and best[0] > left / total + 1e-9:
                break
            left -= self.weight(word)
            for i in self.holders.get(word, ()):
                if i not in seen:
                    seen.add(i)
                    best = max(best or (-1,), (*self._rank(i, key, words, frequency), i))
        if not best or not best[0]:
            best = max((*self._rank(i, key, words, frequency), i) for i in range(len(self.items)))
        return best[0], self.items[best[-1]]
