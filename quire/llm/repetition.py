"""Repetition coverage: how much of a text lies inside passages it repeats.

Words are runs of characters other than space, tab, LF, VT, FF and CR. Rolling
hashes over the word sequence find, for several n-gram lengths, the n-grams that
occur twice or more in a text; the characters they cover, and those of repeated
lines, are held against limits that fall with the length of the n-gram.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quire.llm.batches import measure_texts
from quire.sources.tables import table

MIN_WORDS = 10
WINDOW = 5
# Largest share of words inside repeated windows of WINDOW words, in percent.
MAX_REPEATED_PERCENT = 20
# Largest share of characters inside repeated n-grams, by n-gram length in words.
MAX_NGRAM_COVERAGE = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
MAX_REPEATED_LINE_COVERAGE = 0.30

SYMBOLS = list(b"#*$%&|<>")
SPACES = [0x20, *range(0x09, 0x0E)]
_CHUNK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)

FIELDS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " ngram_coverage double, line_coverage double, base_failed boolean, kept boolean"
)


def byte_counts(raw: bytes) -> np.ndarray:
    """How often each byte value occurs, counted in slices of bounded size."""
    data = np.frombuffer(raw, np.uint8)
    total = np.zeros(256, np.int64)
    for at in range(0, len(data), _CHUNK):
        total += np.bincount(data[at : at + _CHUNK], minlength=256)
    return total


def _scrambled(ids: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each small integer."""
    x = (ids.astype(np.uint64) + np.uint64(1)) * _BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _inside_repeats(hashes: np.ndarray, length: int, n_words: int) -> np.ndarray | None:
    """Which words lie in an n-gram that occurs twice or more; None if there is none."""
    ordered = np.sort(hashes)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return None
    starts = np.isin(hashes, repeated)
    edges = np.zeros(n_words + 1, np.int32)
    edges[: len(starts)] += starts
    edges[length : length + len(starts)] -= starts
    return np.cumsum(edges[:-1]) > 0


def repeated_words(words: list[bytes], lengths: range) -> dict[int, np.ndarray]:
    """For each n-gram length, a mask of the words inside repeated n-grams; lengths without any are left out."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(numbers) == len(words):
        return {}
    values = _scrambled(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    found = {}
    rolling = values
    for length in range(2, min(lengths[-1], len(words)) + 1):
        rolling = rolling[:-1] * _BASE + values[length - 1 :]
        if length in lengths:
            inside = _inside_repeats(rolling, length, len(words))
            if inside is None:  # then no longer n-gram repeats either
                break
            found[length] = inside
    return found


def measure_repetition(raw: bytes) -> tuple:
    """The values of :data:`FIELDS` for one text in UTF-8."""
    words = raw.split()  # on exactly the six separators above
    n_words = len(words)
    counts = byte_counts(raw)
    chars = int(counts.sum() - counts[0x80:0xC0].sum())  # code points, without UTF-8's following bytes
    word_chars = chars - int(counts[SPACES].sum())

    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    n_dup_lines = len(lines) - len(set(lines))
    line_coverage = 0.0
    if n_dup_lines:
        again = sum((n - 1) * len(b"".join(line.split())) for line, n in Counter(lines).items() if n > 1)
        line_coverage = again / sum(map(len, words))

    repeats = repeated_words(words, range(min(MAX_NGRAM_COVERAGE), max(MAX_NGRAM_COVERAGE) + 1))
    n_repeat_words = int(repeats[WINDOW].sum()) if WINDOW in repeats else 0
    base_failed = n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words

    worst, too_much = 0.0, False
    if repeats:
        sizes = np.fromiter(map(len, words), np.int64, n_words)
        shares = {length: float(sizes[inside].sum() / sizes.sum()) for length, inside in repeats.items()}
        worst = max(shares.values())
        too_much = any(share > MAX_NGRAM_COVERAGE[length] for length, share in shares.items())
    kept = not (base_failed or too_much or line_coverage > MAX_REPEATED_LINE_COVERAGE)
    return n_words, word_chars, int(counts[SYMBOLS].sum()), n_dup_lines, n_repeat_words, worst, line_coverage, base_failed, kept


def repetition(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Repetition measures and a verdict for every row of ``docs``: ``key`` and :data:`FIELDS`.

    ``ngram_coverage`` is the largest share of word bytes inside repeated n-grams of
    five to ten words, ``line_coverage`` the share in lines equal to an earlier one.
    A null or empty text has no words, so it fails the base rule. Rows are measured
    one by one: repeated keys give repeated rows, an empty table gives an empty one,
    and other columns of ``docs`` don't matter.
    """
    return measure_texts(docs, [key], text, FIELDS, lambda: lambda texts: [measure_repetition(t) for t in texts])


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition(table(spark, tables_dir, "documents"))
