"""Sums of character n-gram weights over words, each distinct word computed once."""

from __future__ import annotations

import numpy as np

from inspectra.llm import words


def character_grams(texts: list[bytes], sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, feature) for the distinct n-grams of each word, in the order of the words.

    N-grams are taken over UTF-8 bytes with a mark at either edge of the word,
    so beginnings and endings are features of their own.  The whole word is one
    more feature.  Features are hashes below ``buckets``.
    """
    if not texts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    joined = np.frombuffer(b"".join(b"\x02" + w.lower() + b"\x03" for w in texts), np.uint8).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in texts], np.int64)
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(texts)), lengths)
    at = np.arange(len(joined))
    forward, backward = words.powers(len(joined) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((joined + np.uint64(1)) * forward[:-1])])
    whole = words.mix((sums[ends] - sums[ends - lengths]) * backward[ends - lengths])
    pairs = [np.arange(len(texts)) * buckets + (whole % np.uint64(buckets)).astype(np.int64)]
    for n in sizes:
        starts = at[at + n <= ends[owner]]
        grams = words.runs(joined + np.uint64(1), n)[starts]
        pairs.append(owner[starts] * buckets + (grams % np.uint64(buckets)).astype(np.int64))
    pairs = words.distinct(np.concatenate(pairs))
    return pairs // buckets, pairs % buckets


class WordScores:
    """A row of summed feature weights for every word asked for, remembered by the word's hash."""

    def __init__(self, weights: np.ndarray, sizes: tuple[int, ...], most: int = 500_000) -> None:
        self.weights, self.sizes, self.most = weights, sizes, most
        self.hashes, self.scores = np.empty(0, np.uint64), np.empty((0, weights.shape[1]))

    def __call__(self, part: words.Words, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Scores of words given by hash and one place each in ``part``."""
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            texts = [part.text(i) for i in places[first[new]]]
            owner, feature = character_grams(texts, self.sizes, len(self.weights))
            columns = [np.bincount(owner, column[feature], len(texts)) for column in self.weights.T]
            if len(self.hashes) + len(texts) > self.most:
                keep = np.isin(self.hashes, distinct)
                self.hashes, self.scores = self.hashes[keep], self.scores[keep]
            known = np.concatenate([self.hashes, distinct[new]])
            order = np.argsort(known)
            self.hashes = known[order]
            self.scores = np.concatenate([self.scores, np.stack(columns, axis=1)])[order]
        return self.scores[np.searchsorted(self.hashes, distinct)][back]
