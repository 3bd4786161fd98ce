"""Periodic runs: stretches of a text in which a phrase is repeated over and over.

A run of period q appears twice in a text's suffixes: once from its first word and
once from q words further on. Both agree until the run ends, and the words to their
left differ, so the two places are a maximal pair. The pairs come from the tree of
LCP intervals, built bottom-up over the sorted suffixes: each interval joins the places
of its parts, and keeps them in text order, each classed by the word to its left.
Where two places of different classes lie so close together that they overlap by the
wanted exponent, they are a run with both ends known, and nothing has to be extended.

Only places whose first few words occur again in the same text are sorted to the end,
and the texts of a batch are sorted together.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import chain, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import measure_texts

MIN_LENGTH = 6  # words in a run
MIN_EXPONENT = 4  # times that a run holds its period
FEW = 64  # places that are put into a longer list one by one

FIELDS = "starts array<bigint>, lengths array<bigint>, periods array<bigint>, collapsed binary"


class _Numbers(dict):
    """Numbers for words, in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def repeated_suffixes(codes: np.ndarray, shared: int) -> np.ndarray:
    """The places whose first ``shared`` codes, a power of two, occur again, in the order of their suffixes.

    The last code must be unique. Prefixes of 1, 2, 4 ... codes are compared by the
    ranks of their halves, and a place leaves as soon as its prefix is unique.
    """
    order = np.argsort(codes, kind="stable")
    new = np.append(True, np.diff(codes[order]) != 0)
    at = np.arange(len(codes))
    ranks = np.empty(len(codes), np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, at, 0))
    left = order[~(new & np.append(new[1:], True))]
    step, chosen = 1, left
    while len(left):
        if 2 * step <= shared:
            chosen = None
        keys = ranks[left] * len(codes) + ranks[left + step]
        by = np.argsort(keys, kind="stable")
        left, keys = left[by], keys[by]
        outer = ranks[left]
        at = np.arange(len(left))
        new = np.append(True, np.diff(keys) != 0)
        first = np.append(True, np.diff(outer) != 0)
        ranks[left] = outer + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(first, at, 0))
        left = left[~(new & np.append(new[1:], True))]
        step *= 2
        if chosen is None:
            chosen = left
    return chosen[np.argsort(ranks[chosen], kind="stable")]


def common_prefixes(codes: list[int], order: list[int], sure: int) -> list[int]:
    """For each suffix in ``order``, how many codes it shares with the one before it; 0 for the first.

    ``order`` holds every place whose first ``sure`` codes occur again.
    """
    before = dict(zip(order[1:], order))
    shared, length, last = {}, 0, -2
    for place in sorted(order):
        # The next suffix of the text shares at most one code fewer, with a place that is in ``order``, too.
        length = length - 1 if place == last + 1 and length > sure else 0
        last = place
        other = before.get(place)
        if other is None:
            length = 0
        else:
            while codes[place + length] == codes[other + length]:
                length += 1
        shared[place] = length
    return [shared[place] for place in order]


def maximal_pairs(codes: list[int], order: list[int], sure: int, min_length: int, min_exponent: int) -> dict[tuple[int, int], int]:
    """Runs as ``(start, length): period``, from the suffixes in ``order``.

    Goes up the tree of LCP intervals. When two parts of an interval meet, each place
    of the smaller part is compared with its neighbours in the larger one. Places this
    close that share so many words belong to one run, whose own first two places have
    no other place between them, so looking at neighbours misses no run.
    """
    least = min(max(min_length, min_exponent * q) - q for q in range(1, min_length + 1))
    runs: dict[tuple[int, int], int] = {}

    def joined(one: list[int], other: list[int], shared: int) -> list[int]:
        few, many = (one, other) if len(one) < len(other) else (other, one)
        for place in few:
            at = bisect_left(many, place)
            for near in many[max(at - 1, 0) : at + 1]:
                start, period = min(place, near), abs(place - near)
                length = shared + period
                if length >= min_length and length >= min_exponent * period and codes[place - 1] != codes[near - 1]:
                    runs[start, length] = min(period, runs.get((start, length), period))
        if len(few) <= FEW:
            for place in few:
                insort(many, place)
        else:
            many += few
            many.sort()
        return many

    open_parts: list[tuple[int, list[int]]] = []  # places, and what they share with those that follow
    shares = common_prefixes(codes, order, sure)
    for place, shared in zip(order, [*shares[1:], 0]):
        part = [place]
        while open_parts and open_parts[-1][0] >= shared:
            above, places = open_parts.pop()
            part = joined(places, part, above)
        if shared >= least:
            open_parts.append((shared, part))
    return runs


def runs_of_texts(texts: list[list[bytes]], min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> list[list[tuple[int, int, int]]]:
    """The runs ``(start, length, period)`` of each text, given as words, by start and period."""
    numbers = _Numbers()
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    # Each text's words get codes of their own, and a mark stands before each text and after the last.
    begins = np.cumsum(sizes + 1) - sizes
    codes = np.zeros(len(words) + len(texts) + 1, np.int64)
    marks = np.append(begins - 1, len(codes) - 1)
    is_word = np.ones(len(codes), bool)
    is_word[marks] = False
    owner = np.repeat(np.arange(len(texts)), sizes)
    codes[is_word] = owner * len(numbers) + words
    codes[marks] = -1 - np.arange(len(marks))
    sure = 4 if min_length > 5 else 1  # a run's first two places share more codes than this
    order = repeated_suffixes(codes, sure)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if len(order):
        runs = maximal_pairs(codes.tolist(), order.tolist(), sure, min_length, min_exponent)
        starts = np.array([start for start, _ in runs], np.int64)
        at = np.searchsorted(begins, starts, "right") - 1
        for text, start, (_, length), period in zip(at.tolist(), (starts - begins[at]).tolist(), runs, runs.values()):
            found[text].append((start, length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with only the first period of each run, its words joined by one space."""
    kept = bytearray(repeat(1, len(words)))
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return b" ".join([w for w, k in zip(words, kept) if k] if runs else words)


def periodic_runs(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """For every row: ``key``, its ``runs`` and the ``collapsed`` text.

    ``runs`` is an array of ``start``, ``length`` and ``period``, all in words, by start
    and then period. A run is a stretch in which words one period apart are equal, for
    the smallest such period; it holds at least ``min_length`` words and
    ``min_exponent`` periods, and no word beside it continues it. ``collapsed`` keeps the
    first period of each run and all words outside runs, joined by one space. Null,
    empty and blank texts have no runs and an empty collapsed text. Rows are judged one
    by one: repeated keys give repeated rows, an empty table gives an empty one,
    and other columns don't matter.
    """
    if min_exponent < 3 or min_length < min_exponent:
        raise ValueError("runs are found from three periods on, and hold at least one word for each")

    def start():
        def measure(texts: list[bytes]) -> list[tuple]:
            words = [text.split() for text in texts]
            found = []
            for own, runs in zip(words, runs_of_texts(words, min_length, min_exponent)):
                starts, lengths, periods = zip(*runs) if runs else ((), (), ())
                found.append((starts, lengths, periods, collapsed(own, runs)))
            return found

        return measure

    measured = measure_texts(docs, [key], text, FIELDS, start)
    runs = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    return measured.select(key, runs.alias("runs"), F.col("collapsed").cast("string").alias("collapsed"))


def with_digests(found: DataFrame) -> DataFrame:
    """``found`` with its longest run and SHA-256 digests in place of the runs and the collapsed text.

    Adds ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli``, a thousandth of its period, of the
    longest run, the first and then the shortest period of several, or null; and digests, in lower-case
    hexadecimal, of the runs as lines ``start,length,period`` and of the collapsed text.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    others = [c for c in found.columns if c not in ("runs", "collapsed")]
    return found.withColumn("best", best).select(
        *others,
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("best")["start"].alias("start"),
        (-F.col("best")["col1"]).alias("length"),
        F.col("best")["period"].alias("period"),
        F.expr("-1000 * best.col1 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
