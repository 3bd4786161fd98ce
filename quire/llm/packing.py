"""Packing tokenised documents into training sequences of one fixed length.

Best-fit decreasing: the longest piece goes first, each into the sequence whose
free space it fills best, found by a segment tree over the capacities. Documents
longer than a sequence are split without loss into pieces that say where they
begin. Each task packs its own documents, a bounded window of tokens at a time, so
nothing is shuffled and no task holds more than one window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quire.llm.batches import small_parts
from quire.llm.bpe import Encoder, read_vocabulary
from quire.sources.tables import table

SEQUENCE_LENGTH = 2048
WINDOW_TOKENS = 1 << 22  # tokens packed together; about 2,000 sequences
# Ids and positions are stored as little-endian unsigned 16-bit integers.
STORED = np.dtype("<u2")


class FreeSpace:
    """Open sequences by free capacity; a segment tree finds the smallest capacity that suffices."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)  # sequences below each node
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, number: int, free: int) -> None:
        """Offer sequence ``number`` with ``free`` places."""
        self.bins[free].append(number)
        self._count(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the fullest sequence with ``size`` free places, and its free places."""
        node = size + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return self.bins[free].pop(), free

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of piece numbers: every piece once, no sequence above ``capacity``."""
    packed: list[list[int]] = []
    space = FreeSpace(capacity)
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = space.take(sizes[piece])
        if found is None:
            found = len(packed), capacity
            packed.append([])
        number, free = found
        packed[number].append(piece)
        if free > sizes[piece]:
            space.add(number, free - sizes[piece])
    return packed


def _sequence(pieces: list[tuple], length: int, padding: int) -> tuple:
    """One packed sequence from its pieces ``(key, offset, ids)``."""
    ids, positions = np.full(length, padding, STORED), np.zeros(length, STORED)
    ends = np.cumsum([0, *(len(p[2]) for p in pieces)])
    for (_, _, piece), start, end in zip(pieces, ends, ends[1:]):
        ids[start:end] = piece
        positions[start:end] = np.arange(end - start)
    return int(ends[-1]), ids.tobytes(), positions.tobytes(), ends.tolist(), [p[0] for p in pieces], [p[1] for p in pieces]


def pack(
    docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Training sequences of ``length`` tokens that hold every token of every text once.

    One row per sequence: ``sequence_id``; ``n_tokens`` in use; ``ids``, a row of the
    id matrix, padded with the vocabulary's last special token; ``positions``, which
    start again at 0 with each segment; ``segment_ends``, the cumulative segment
    lengths from 0; and for each segment its document (``doc_ids``) and the token of
    the document that it starts with (``offsets``). Null, empty and blank texts have
    no tokens and appear in no sequence; repeated rows are packed as often as they
    occur; an empty table gives no sequence; other columns don't matter.
    """
    if length > 1 << 16:
        raise ValueError("positions are stored in 16 bits: sequences have at most 65,536 tokens")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = "sequence_id bigint, n_tokens int, ids binary, positions binary, segment_ends array<int>"
    kind = docs.schema[key].dataType
    schema = T.StructType(
        [*T.StructType.fromDDL(fields).fields, T.StructField("doc_ids", T.ArrayType(kind)), T.StructField("offsets", T.ArrayType(T.LongType()))]
    )
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        padding = len(encoder.tokens) - 1
        if padding >= 1 << 16:
            raise ValueError("ids are stored in 16 bits: the vocabulary has at most 65,536 tokens")
        number = TaskContext.get().partitionId() << 33
        window: list[tuple] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            sequences = best_fit_decreasing([len(p[2]) for p in window], length)
            for at in range(0, len(sequences), 512):
                rows = [_sequence([window[i] for i in s], length, padding) for s in sequences[at : at + 512]]
                columns = [range(number, number + len(rows)), *zip(*rows)]
                number += len(rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            for part in small_parts(batch, 1):
                encoded = encoder.encode([raw or b"" for raw in part.column(1).to_pylist()])
                for doc, raw in zip(part.column(0).to_pylist(), encoded):
                    ids = np.frombuffer(raw, "<u4").astype(STORED)
                    window += [(doc, at, ids[at : at + length]) for at in range(0, len(ids), length)]
                    held += len(ids)
                    if held >= WINDOW_TOKENS:
                        yield from packed()
                        window.clear()
                        held = 0
        if window:
            yield from packed()

    return docs.select(key, F.col(text).cast("binary").alias(f"{text} ")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2,048 tokens."""
    return pack(table(spark, tables_dir, "documents"), read_vocabulary())
