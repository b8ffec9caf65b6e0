"""Spelling variants: words that differ by one letter, and the form they stand for.

Letters are hashed to a few symbols.  The reduced words that one edit can reach
from a word's own reduced form are generated in full; those that occur among the
reduced words lead to candidates, which are then compared letter by letter.  Two
words one edit apart are also at most one edit apart when reduced, so none is
missed, and few symbols keep the neighbourhoods small.

Reduced words are handled as 64-bit polynomial hashes, so each neighbour costs the
same for a very long word as for a short one.  A bitmap of fixed size tells which
can't occur, before anything is shuffled; when it fills up, more candidates are
shuffled and the result stays the same.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.llm.words import mix

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT = 7, 2
#: A form must be this many times as frequent as the word it stands for.
RATIO = 10
SYMBOLS = 8
#: Different runs of letters that one task counts before it passes them on.
COUNTED_AT_ONCE = 200_000
FILTER_BITS = 1 << 26

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_VALUES = mix(np.arange(SYMBOLS, dtype=np.uint64), 11)


def _count(min_letters: int):
    """Runs of letters with their number, added up over many texts at a time."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = re.compile(f"[{LETTERS}]{{{min_letters},}}")
        found: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update(run.findall(text or ""))
                if len(found) > COUNTED_AT_ONCE:
                    yield pd.DataFrame(found.items(), columns=["run", "n"])
                    found.clear()
        yield pd.DataFrame(found.items(), columns=["run", "n"])

    return count


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of letters of all whole texts, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = documents.select("text").mapInPandas(_count(min_letters), "run string, n long")
    words = runs.groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= min_count)


class Reduced:
    """Reduced forms of a run of words, with the hashes of all their neighbours."""

    def __init__(self, words: list[str]):
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        ends = np.cumsum(self.lengths)
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        self.at = np.arange(len(letters)) - (ends - self.lengths)[self.owner]
        powers = np.full(self.lengths.max(initial=0) + 1, np.uint64(_BASE))
        powers[0] = 1
        self.powers = np.cumprod(powers, dtype=np.uint64)
        self.symbols = (mix(letters.astype(np.uint64), 12) % np.uint64(SYMBOLS)).astype(np.int64)
        terms = _VALUES[self.symbols] * self.powers[self.at]
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)))
        starts = sums[ends - self.lengths]
        self.hashes = sums[ends] - starts
        self.before = sums[:-1] - starts[self.owner]
        self.terms = terms

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word number, hash) of every reduced word at most one edit away."""
        whole, power = self.hashes[self.owner], self.powers[self.at]
        everyone = np.arange(len(self.lengths))
        yield everyone, self.hashes
        yield self.owner, self.before + (whole - self.before - self.terms) * np.uint64(_BACK)
        for symbol, value in enumerate(_VALUES):
            other = self.symbols != symbol
            yield self.owner[other], (whole - self.terms + value * power)[other]
            yield self.owner, self.before + value * power + (whole - self.before) * np.uint64(_BASE)
            yield everyone, self.hashes + value * self.powers[self.lengths]


def _reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            yield frame.assign(reduced=Reduced(list(frame["word"])).hashes.view(np.int64))


def _reach(present: np.ndarray):
    """Reduced words one edit away from each word, those that can't occur left out."""

    def reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            found = []
            for owner, hashes in Reduced(list(frame["word"])).neighbours():
                slot = hashes & np.uint64(FILTER_BITS - 1)
                there = (present[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                found.append(pd.DataFrame({"owner": owner[there], "reduced": hashes[there].view(np.int64)}))
            reached = pd.concat(found, ignore_index=True).drop_duplicates()
            yield pd.DataFrame({"word": frame["word"].to_numpy()[reached["owner"]], "reduced": reached["reduced"]})

    return reach


def _present(words: DataFrame) -> np.ndarray:
    """Bitmap of the reduced words, ``FILTER_BITS`` large whatever their number."""
    slot = F.col("reduced").bitwiseAND(F.lit(FILTER_BITS - 1))
    marks = words.select(F.shiftright(slot, 6).alias("at"), F.expr("shiftleft(1L, int(reduced & 63))").alias("mark"))
    marks = marks.groupBy("at").agg(F.bit_or("mark").alias("marks")).toPandas()
    present = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    present[marks["at"].to_numpy(dtype=np.int64)] = marks["marks"].to_numpy(dtype=np.int64).view(np.uint64)
    return present


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for words that differ by exactly one edit, both ways round.

    ``words`` holds distinct words with their number ``n`` and ``reduced`` hash.  An
    edit inserts, deletes or replaces one letter.
    """
    reached = words.select("word").mapInPandas(_reach(_present(words)), "word string, reduced long")
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "reduced")
    return reached.join(others, "reduced").where(F.levenshtein("word", "other", 1) == 1).select("word", "other", "other_n")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of (word, form), which has no circle."""
    ends = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = stored(ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not ends.where("moved").limit(1).count():
            return ends.select("word", "root")
        ends = ends.drop("moved")


def spelling_variants(documents: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Every word of the texts with the commoner word that it is a variant of.

    Returns word, n, n_near (words one edit away), form (the most frequent of them,
    if it is at least ``ratio`` times as frequent; ties go to the first by code
    point), form_n, and root (the last form on following forms; the word itself
    if it has none).  Null and empty texts hold no words, repeated documents count
    each time, and columns other than ``text`` are ignored.
    """
    words = stored(count_words(documents).mapInPandas(_reduce, "word string, n long, reduced long"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best")
    near = words.join(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    stands = -F.col("best.minus") >= ratio * F.col("n")
    near = stored(
        near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(stands, F.col("best.other")).alias("form"), F.when(stands, -F.col("best.minus")).alias("form_n")),
        "forms",
    )
    return near.join(roots(near.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
