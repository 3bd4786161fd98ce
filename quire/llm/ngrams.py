"""Hashed n-grams of texts in numpy, and how often they occur in groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import small_parts

BITS = 16
BUCKETS = 1 << BITS
_CHUNK = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _shapes() -> np.ndarray:
    """The kind of each byte: a letter's case, a digit, white space, punctuation or another sign."""
    kinds = np.zeros(256, np.uint8)
    for byte in range(128):
        char = chr(byte)
        tests = (char.islower(), char.isupper(), char.isdigit(), char == "\n", char.isspace(), char in ".,;:!?")
        kinds[byte] = next((kind for kind, met in enumerate(tests, 1) if met), 0)
    kinds[128:] = kinds[ord("a")]  # parts of letters outside ASCII
    return kinds


SHAPES = _shapes()


def hashed(data: np.ndarray, length: int) -> np.ndarray:
    """The bucket of each run of ``length`` bytes, eight at most."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    wide = data.astype(np.uint64)
    codes = wide[:n].copy()
    for at in range(1, length):
        codes <<= np.uint64(8)
        codes |= wide[at : at + n]
    return (((codes + np.uint64(length)) * _FACTOR) >> np.uint64(64 - BITS)).astype(np.int64)


def features(text: bytes, lengths: Sequence[int], shape_length: int = 0) -> Iterator[np.ndarray]:
    """Buckets of all byte n-grams of a text, and of n-grams of its byte kinds, in parts of bounded size."""
    data = np.frombuffer(text, np.uint8)
    longest = max(*lengths, shape_length)
    for at in range(0, max(len(data) - longest + 1, 1), _CHUNK):
        part = data[at : at + _CHUNK + longest - 1]
        for length in lengths:
            yield hashed(part, length)
        if shape_length:
            yield hashed(SHAPES[part], shape_length)


def count_ngrams(rows: DataFrame, group: str, text: str, features_of: Callable[[bytes], Iterator[np.ndarray]]) -> DataFrame:
    """How often each bucket occurs in the texts of each group: ``group``, ``bucket``, ``n``.

    ``group`` is a string column with few values. Each task adds up its own rows first
    and hands on at most :data:`BUCKETS` rows for each group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in small_parts(batch, 1):
                for name, raw in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    total = counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                    for buckets in features_of(raw or b""):
                        total += np.bincount(buckets, minlength=BUCKETS)
        for name, total in counts.items():
            used = np.flatnonzero(total)
            columns = [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["group", "bucket", "n"])

    chosen = rows.select(F.col(group).cast("string").alias("group"), F.col(text).cast("binary").alias("text"))
    partial = chosen.mapInArrow(run, "group string, bucket int, n bigint")
    return partial.groupBy("group", "bucket").agg(F.sum("n").alias("n"))
