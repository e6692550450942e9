"""Rows of different length in flat arrays, and a store of each word's token ids."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import chain, compress, count, islice

import numpy as np

# Words whose tokens a worker remembers.
REMEMBERED = 200_000


class Ragged:
    """Rows of different length in one flat array: row ``i`` starts at ``starts[i]``."""

    def __init__(self, flat: np.ndarray, lengths: np.ndarray, starts: np.ndarray | None = None):
        self.flat, self.lengths = flat, lengths
        self.starts = np.cumsum(lengths) - lengths if starts is None else starts

    def take(self, rows: np.ndarray) -> Ragged:
        """The given rows, one behind the other."""
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[rows] - ends + lengths, lengths)
        return Ragged(self.flat[shift + np.arange(len(shift))], lengths)

    def merged(self, counts: np.ndarray) -> Ragged:
        """``counts`` consecutive rows at a time as one row."""
        ends = np.concatenate([[0], np.cumsum(self.lengths)])
        return Ragged(self.flat, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])]))

    def with_rows(self, more: Ragged) -> Ragged:
        return Ragged(np.concatenate([self.flat, more.flat]),
                      np.concatenate([self.lengths, more.lengths]),
                      np.concatenate([self.starts, more.starts + len(self.flat)]))


class WordStore:
    """Token ids of words, encoded once and looked up from then on.

    ``encode`` turns a list of new words into one row of ids each. A store of
    more than ``remembered`` words keeps the half that was looked up most.
    """

    def __init__(self, encode: Callable[[list[str]], Ragged], remembered: int = REMEMBERED):
        self._encode, self._remembered = encode, remembered
        self.rows = Ragged(np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64))
        self._uses = np.zeros(0, dtype=np.int64)
        self._number([])

    def _number(self, words: Iterable[str]) -> None:
        """Number the words; from then on, looking up a new word gives it the next number."""
        self._places = defaultdict(None, zip(words, count()))
        self._places.default_factory = self._places.__len__

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self._uses, kind="stable")[:self._remembered // 2])
        held = np.zeros(len(self._uses), dtype=bool)
        held[kept] = True
        self._number(list(compress(self._places, held)))
        self.rows = self.rows.take(kept)
        # Older uses count half, so that words which are no longer used make room.
        self._uses = self._uses[kept] // 2

    def places(self, rows: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Where ``self.rows`` has each word of all rows, and how many words each row has."""
        if len(self._places) > self._remembered:
            self._forget()
        counts = np.array([len(words) for words in rows], dtype=np.int64)
        known = len(self._places)
        at = np.fromiter(map(self._places.__getitem__, chain.from_iterable(rows)),
                         dtype=np.int64, count=counts.sum())
        new = list(islice(reversed(self._places), len(self._places) - known))[::-1]
        if new:
            self.rows = self.rows.with_rows(self._encode(new))
        uses = np.bincount(at, minlength=len(self._places))
        uses[:known] += self._uses
        self._uses = uses
        return at, counts
