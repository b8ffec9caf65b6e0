"""Surface features of stretches of text: whole documents or single lines.

All features are shares or logarithms, computed for many stretches at once on
the bytes of an Arrow column.  They describe how a text is written (case,
symbols, repetition, word lengths), not what it is about.
"""

from __future__ import annotations

import numpy as np

from encore.llm.words import Words, find_words, mix, window_hashes

SYMBOLS = b"#*$%&|<>"
_CLASSES = {
    "lower": range(ord("a"), ord("z") + 1),
    "upper": range(ord("A"), ord("Z") + 1),
    "digit": range(ord("0"), ord("9") + 1),
    "symbol": SYMBOLS,
    "shout": b"!?",
    "stop": b".,;:",
    "line": b"\n",
    "wide": range(128, 256),
}
FEATURES = 18


def count_in(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Number of set marks in each stretch between neighbouring edges."""
    return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[edges])


def distinct_in(values: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """Number of distinct 64-bit values of each owner."""
    keys = values ^ mix(owner.astype(np.uint64), 4)
    order = np.argsort(keys)
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    return np.bincount(owner[order][new], minlength=owners)


def profile(data: np.ndarray, edges: np.ndarray, words: Words | None = None) -> np.ndarray:
    """A row of features for each stretch ``data[edges[i]:edges[i + 1]]``."""
    words = words or find_words(data, edges)
    n = len(edges) - 1
    size = np.maximum(np.diff(edges), 1)
    count = np.diff(words.first)
    some = np.maximum(count, 1)
    owner = np.repeat(np.arange(n), count)
    kinds = {}
    for name, members in _CLASSES.items():
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        kinds[name] = count_in(table[data], edges)
    letters = np.maximum(kinds["lower"] + kinds["upper"], 1)
    lengths = words.ends - words.starts
    same = np.zeros(len(owner), dtype=bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    pairs = window_hashes(words.hashes, 2)
    inside = owner[1:] == owner[:-1] if len(owner) else np.zeros(0, dtype=bool)
    distinct = distinct_in(words.hashes, owner, n)
    distinct_pairs = distinct_in(pairs[inside], owner[1:][inside], n)
    columns = [
        kinds["upper"] / letters,
        kinds["digit"] / size,
        np.sqrt(kinds["symbol"] / size),
        np.sqrt(kinds["shout"] / some),
        kinds["stop"] / some,
        kinds["line"] / some,
        kinds["wide"] / size,
        np.log1p(count),
        np.minimum((size - kinds["wide"] / 2) / some, 40) / 10,
        np.bincount(owner, lengths <= 3, minlength=n) / some,
        np.bincount(owner, lengths >= 12, minlength=n) / some,
        count_in(same, words.first) / some,
        distinct / some,
        np.log1p(distinct),
        (distinct_pairs + 1) / some.clip(1),
        np.log1p(distinct_pairs),
        (count == 0).astype(float),
        np.sqrt(kinds["symbol"] / some),
    ]
    return np.stack(columns, axis=1).clip(0, 20).astype(np.float32)
