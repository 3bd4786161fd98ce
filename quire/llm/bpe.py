"""Byte-pair encoding with a given vocabulary, and decoding back to text.

A vocabulary file is the JSON of a word-level BPE: texts are normalised (NFC,
white space runs to one space, lower case), split into words by a pattern, and
each word's UTF-8 bytes are merged by rank, its last symbol carrying ``</w>``.

Merging works on contiguous arrays: a word holds its parts and, beside them, the
rank of each adjacent pair. The smallest rank is merged, which deletes one
boundary, and the two neighbouring ranks are looked up anew. Short words of equal
length do this together, as the rows of one matrix; long runs without a break
use a heap, since scanning them again for every merge would take quadratic time.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, pre_tokenizers

from quire.llm.batches import measure_texts
from quire.sources.tables import table

VOCABULARY = "word_bpe_49k.json"
SHORT = 32  # longest word, in bytes, that is merged by scanning
# Memory for encoded runs of characters between white space; when it is full, an encoder starts again.
REMEMBERED_BYTES = 24 << 20
MARK = "\ue000"
_NONE = np.iinfo(np.int32).max
_SLOTS = 1 << 18

RESULTS = {"n_tokens": "bigint", "ids": "binary", "decoded": "string", "ids_sha256": "string", "decoded_sha256": "string"}


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Merges:
    """Merge ranks by pair of ids, in a hash table that numpy can search for many pairs at once."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        self.merged = np.array(merged, np.int32)
        self.rank_of = {pair: rank for rank, pair in enumerate(pairs)}
        keys = np.array([(a << 32) | b for a, b in pairs], np.int64)
        self.keys = np.full(_SLOTS, -1, np.int64)
        self.ranks = np.full(_SLOTS, _NONE, np.int32)
        self.probes = 0
        waiting, ranks = keys, np.arange(len(keys), dtype=np.int32)
        while len(waiting):  # each round puts what finds its slot free one slot further on
            slots = (self._slot(waiting) + self.probes) & (_SLOTS - 1)
            free = self.keys[slots] == -1
            _, first = np.unique(slots, return_index=True)
            placed = np.zeros(len(slots), bool)
            placed[first] = True
            placed &= free
            self.keys[slots[placed]], self.ranks[slots[placed]] = waiting[placed], ranks[placed]
            waiting, ranks = waiting[~placed], ranks[~placed]
            self.probes += 1

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or a number above all ranks if the pair never merges."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], _NONE)
        missing = np.flatnonzero((found == _NONE) & (self.keys[slots] != -1))
        for step in range(1, self.probes):
            if not len(missing):
                break
            at = (slots[missing] + step) & (_SLOTS - 1)
            hit = self.keys[at] == keys[missing]
            found[missing[hit]] = self.ranks[at[hit]]
            missing = missing[~hit & (self.keys[at] != -1)]
        return found


def merge_short(parts: np.ndarray, merges: Merges) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge words of equal length, one per row of ``parts``, each by its own smallest rank first.

    Yields the numbers of rows that are done, and their ids, as soon as they are.
    """
    n_words, length = parts.shape
    rows = np.arange(n_words)
    ranks = merges.ranks_of(parts[:, :-1].ravel(), parts[:, 1:].ravel()).reshape(n_words, length - 1)
    while len(rows):
        if length == 1:
            yield rows, parts
            return
        at = ranks.argmin(1)
        best = ranks[np.arange(len(rows)), at]
        over = best == _NONE
        if over.any():
            yield rows[over], parts[over]
            rows, parts, ranks, at, best = (x[~over] for x in (rows, parts, ranks, at, best))
            if not len(rows):
                return
        each = np.arange(len(rows))
        parts[each, at] = merges.merged[best]
        # Delete the boundary: what stood right of it moves one place to the left.
        length -= 1
        columns = np.arange(length)
        parts = np.take_along_axis(parts, columns + (columns > at[:, None]), 1)
        if length > 1:
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), 1)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < length - 1)
            ranks[left, at[left] - 1] = merges.ranks_of(parts[left, at[left] - 1], parts[left, at[left]])
            ranks[right, at[right]] = merges.ranks_of(parts[right, at[right]], parts[right, at[right] + 1])


def merge_long(parts: list[int], merges: Merges) -> list[int]:
    """Merge one word of any length, with its candidate pairs in a heap."""
    n = len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank_of, merged = merges.rank_of, merges.merged
    heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := rank_of.get((parts[i], parts[i + 1]))) is not None]
    heapq.heapify(heap)
    while heap:
        rank, i, left, right = heapq.heappop(heap)
        j = after[i]
        if parts[i] != left or j >= n or parts[j] != right:
            continue  # one of the two has been merged meanwhile
        parts[i], parts[j] = int(merged[rank]), -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
        for a, b in ((before[i], i), (i, k)):
            if a >= 0 and b < n and (r := rank_of.get((parts[a], parts[b]))) is not None:
                heapq.heappush(heap, (r, a, parts[a], parts[b]))
    return [p for p in parts if p != -1]


def binary_rows(sizes: np.ndarray, data: bytes | pa.Buffer) -> pa.LargeBinaryArray:
    """``data`` cut into values of the given sizes, in bytes."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def cut(values: pa.LargeBinaryArray, counts: Sequence[int]) -> list[bytes]:
    """``values``, joined in groups of the given numbers of values."""
    if not len(values):
        return [b""] * len(counts)
    ends = np.frombuffer(values.buffers()[1], np.int64)[np.cumsum([0, *counts])].tolist()
    data = memoryview(values.buffers()[2] or b"")
    return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]


class Encoder:
    """Texts to token ids and back, remembering what it has encoded.

    Texts fall into runs of characters between white space, and runs into words. Each
    distinct run and each distinct word of a batch is handled once, in Arrow arrays.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in (ids | self.special).items()}
        self.tokens = pa.array([f"{tokens.get(i, '')} ".encode() for i in range(max(tokens) + 1)], pa.large_binary())
        end = spec["model"]["end_of_word_suffix"]
        self.inner = np.array([ids[s] for s in byte_symbols()], np.int32)
        self.last = np.array([ids[s + end] for s in byte_symbols()], np.int32)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.merges = Merges([(ids[a], ids[b]) for a, b in pairs], [ids[a + b] for a, b in pairs])
        self.normalizer = Tokenizer.from_str(vocabulary).normalizer
        # Runs are split many at a time, one to a line.
        pattern = "\\n|" + spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        # Outside ASCII, which characters are letters depends on the Unicode version, so the library decides.
        self.splitter = pre_tokenizers.Split(Regex(pattern), behavior="removed", invert=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.runs, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def _words(self, text: str) -> list[str]:
        """The words and line breaks of a normalised text."""
        return self.words.findall(text) if text.isascii() else [word for word, _ in self.splitter.pre_tokenize_str(text)]

    def split(self, lines: str) -> list[str]:
        """The words of runs that stand one to a line, and the line breaks; special tokens stay whole."""
        if not any(s in lines for s in self.special):
            # In ASCII, lower case is all that the normaliser changes besides white space.
            if lines.isascii():
                return self._words(lines.lower())
            # White space of all kinds becomes spaces, so a private character marks the line breaks.
            if MARK not in lines:
                normal = self.normalizer.normalize_str(lines.replace("\n", f" {MARK} "))
                return ["\n" if word == MARK else word for word in self._words(normal)]
        found = []
        for line in lines.split("\n"):
            for part in self.cut.split(line):
                found += [part] if part in self.special else self._words(self.normalizer.normalize_str(part))
            found.append("\n")
        return found[:-1]

    def merge(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The token ids of distinct words; those of equal length are merged together."""
        whole = {"\n": b""} | {w: np.array([i], "<u4").tobytes() for w, i in self.special.items()}
        places = {place: ids for w, ids in whole.items() if (place := pc.index(words, w).as_py()) >= 0}
        numbers, sizes, data = [np.array([*places], np.int64)], [np.array([len(i) for i in places.values()], np.int64)], [*places.values()]
        lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        lengths[[*places]] = 0
        order = np.argsort(lengths, kind="stable")[len(places) :]
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
            length = int(lengths[group[0]])
            parts = np.frombuffer(b"".join(words.take(group).view(pa.binary()).to_pylist()), np.uint8).reshape(-1, length)
            parts = np.concatenate([self.inner[parts[:, :-1]], self.last[parts[:, -1:]]], 1)
            if length <= SHORT:
                done = merge_short(parts, self.merges)
            else:
                done = (([row], np.array([merge_long(word.tolist(), self.merges)])) for row, word in enumerate(parts))
            for rows, ids in done:
                numbers.append(group[rows])
                sizes.append(np.full(len(rows), 4 * ids.shape[1]))
                data.append(ids.astype("<u4").tobytes())
        return binary_rows(np.concatenate(sizes), b"".join(data)).take(np.argsort(np.concatenate(numbers)))

    def learn(self, runs: pa.StringArray) -> pa.LargeBinaryArray:
        """The token ids of distinct runs of characters between white space."""
        simple = pc.string_is_ascii(runs).to_numpy(zero_copy_only=False)
        groups = [group for group in (np.flatnonzero(simple), np.flatnonzero(~simple)) if len(group)]
        found = []
        for group in groups:
            lines = b"\n".join(runs.take(group).view(pa.binary()).to_pylist())
            words = pa.array(self.split(lines.decode("utf-8", "replace")), pa.string()).dictionary_encode()
            ids = self.merge(words.dictionary).take(words.indices)
            breaks = np.flatnonzero(pc.equal(words, "\n").to_numpy(zero_copy_only=False))
            ends = np.frombuffer(ids.buffers()[1], np.int64)[np.append(breaks, len(words))]
            found.append(binary_rows(np.diff(ends, prepend=0), ids.buffers()[2] or b""))
        return pa.concat_arrays(found).take(np.argsort(np.concatenate(groups)))

    def look_up(self, runs: pa.StringArray) -> pa.LargeBinaryArray:
        """The token ids of distinct runs, which it remembers while there is room."""
        places = pc.fill_null(pc.index_in(runs, self.runs), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = places < 0
        if not new.any():
            return self.ids.take(places)
        unknown = runs.filter(pa.array(new))
        places[new] = len(self.runs) + np.arange(len(unknown))
        every = pa.concat_arrays([self.ids, self.learn(unknown)])
        found = every.take(places)
        if self.runs.nbytes + self.ids.nbytes < REMEMBERED_BYTES:
            self.runs, self.ids = pa.concat_arrays([self.runs, unknown]), every
        else:
            self.runs, self.ids = runs, found
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The token ids of each UTF-8 text, as little-endian unsigned 32-bit integers."""
        # No word and no special token holds white space.
        split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        runs = split.flatten().dictionary_encode()
        return cut(self.look_up(runs.dictionary).take(runs.indices), np.diff(split.offsets))

    def decode(self, texts: list[bytes]) -> list[str]:
        """The text of each list of token ids: the tokens with one space between them, special tokens included."""
        return [raw[:-1].decode() for raw in cut(self.tokens.take(np.frombuffer(b"".join(texts), "<u4")), [len(ids) // 4 for ids in texts])]


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's content; by default that of :data:`VOCABULARY` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(
    docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", results: Sequence[str] = ("n_tokens", "ids", "decoded")
) -> DataFrame:
    """Encode every text and decode its ids: ``key`` and the chosen ``results``, names from :data:`RESULTS`.

    ``ids`` holds little-endian unsigned 32-bit integers, as ``numpy.frombuffer(ids, "<u4")`` reads them; ``decoded``
    is the text they decode to. Both also come as SHA-256 digests in lower-case hexadecimal, for those who only
    compare. ``vocabulary`` is the content of a vocabulary file; executors get it from the
    driver, so they need no such file. A null text counts as empty: no tokens and
    an empty decoded text. Rows are encoded one by one: repeated keys give
    repeated rows, and other columns of ``docs`` don't matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        encoder = Encoder(shared.value)

        def measure(texts: list[bytes]) -> list[tuple]:
            encoded = encoder.encode(texts)
            decoded = encoder.decode(encoded)
            found = {
                "n_tokens": lambda: [len(ids) // 4 for ids in encoded],
                "ids": lambda: encoded,
                "decoded": lambda: decoded,
                "ids_sha256": lambda: [hashlib.sha256(ids).hexdigest() for ids in encoded],
                "decoded_sha256": lambda: [hashlib.sha256(text.encode()).hexdigest() for text in decoded],
            }
            return list(zip(*(found[name]() for name in results)))

        return measure

    return measure_texts(docs, [key], text, ", ".join(f"{name} {RESULTS[name]}" for name in results), start)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded text of every document."""
    return encode_and_decode(table(spark, tables_dir, "documents"), read_vocabulary(), results=("n_tokens", "ids_sha256", "decoded_sha256"))
