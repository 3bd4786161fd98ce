"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

Each conversation becomes a path of turn keys, a digest and a length for each turn, so
no text is shuffled. Equal paths are counted first, and the rest is sorted and dealt to
range shards. A shard numbers its turns in a dictionary and puts its paths into a
ternary search tree, the middle one first, so that the tree stays balanced. One pass
from the last node to the first then adds up members, leaves and savings. Only nodes on
the first and last path of a shard can go on in another one. They are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.saved import look_up, saved

KEY_BYTES = 20  # of a turn: 16 of its digest and 4 of its length
SHARD_TURNS = 1 << 19  # turns that one search tree holds, unless one path is longer
IDS_AT_ONCE = 1 << 16  # conversation ids that are joined in one piece

NODE = (
    "depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, sequence_id string, node_id string, parent_id string, size bigint"
)
NODE_ROWS = pa.schema([(name, {"bigint": pa.int64(), "string": pa.string()}[kind]) for name, kind in map(str.split, NODE.split(", "))])
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sequence_id"]


def conversation_paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, its ``path`` of turn keys, and the ``sequence_id`` of equal paths.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``members`` lists the ``conv_id`` of conversations
    that count even without turns. Turns are ordered by ``turn``, null first, and equal numbers by their keys.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    key = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))
    keyed = turns.select("conv_id", F.struct("turn", key.alias("key")).alias("at"))
    alone = members.select("conv_id").withColumn("at", F.lit(None).cast(keyed.schema["at"].dataType))
    ordered = F.transform(F.sort_array(F.collect_list("at")), lambda t: t["key"])
    paths = keyed.unionAll(alone).groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))
    return paths.withColumn("sequence_id", F.md5("path"))


class SearchTree:
    """A ternary search tree over paths of numbered turns; node 0 is the textless root.

    ``below`` links a node to the tree of its next turns, in which ``lower`` and
    ``higher`` lead to smaller and larger numbers. Parents have smaller numbers than their children.
    """

    def __init__(self):
        self.turns, self.parents, self.depths = [-1], [-1], [0]
        self.below, self.lower, self.higher = [0], [0], [0]

    def _add(self, turn: int, parent: int) -> int:
        for links in (self.below, self.lower, self.higher):
            links.append(0)
        self.turns.append(turn)
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        return len(self.turns) - 1

    def insert(self, path: list[int]) -> int:
        """The node at which ``path`` ends."""
        turns, lower, higher = self.turns, self.lower, self.higher
        parent = 0
        for turn in path:
            links, at = self.below, parent
            while (node := links[at]) and turns[node] != turn:
                links, at = (lower, node) if turn < turns[node] else (higher, node)
            if not node:
                node = links[at] = self._add(turn, parent)
            parent = node
        return parent

    def insert_sorted(self, paths: list[list[int]]) -> list[int]:
        """The end nodes of sorted paths, which are inserted middle first."""
        ends = [0] * len(paths)
        waiting = [(0, len(paths))]
        while waiting:
            start, stop = waiting.pop()
            if start < stop:
                middle = (start + stop) // 2
                ends[middle] = self.insert(paths[middle])
                waiting += [(middle + 1, stop), (start, middle)]
        return ends

    def way_up(self, node: int) -> Iterator[int]:
        """``node`` and the nodes above it, up to the root."""
        while node >= 0:
            yield node
            node = self.parents[node]


def shard_nodes(rows: list[tuple[bytes, int, int, str]]) -> list[list]:
    """The columns of :data:`NODE` for the sorted, distinct paths ``(path, conv_id, n_convs, sequence_id)`` of a shard.

    Nodes on the first and last path have a ``node_id``. Their counts of children,
    leaves and savings leave out what hangs on other such nodes, and themselves.
    """
    split = [[path[at : at + KEY_BYTES] for at in range(0, len(path), KEY_BYTES)] for path, *_ in rows]
    keys = sorted({key for path in split for key in path})
    numbers = {key: number for number, key in enumerate(keys)}
    tree = SearchTree()
    ends = tree.insert_sorted([[numbers[key] for key in path] for path in split])
    total = len(tree.turns)
    convs: list[int | None] = [None] * total
    counts, children, leaves, saved_tokens = ([0] * total for _ in range(4))
    sequences: list[str | None] = [None] * total
    for end, (_, conv, n, sequence) in zip(ends, rows):
        convs[end], counts[end], sequences[end] = conv, n, sequence
    sizes = [0, *(int.from_bytes(keys[turn][16:]) for turn in tree.turns[1:])]
    node_ids: list[str | None] = [None] * total
    for node in sorted({*tree.way_up(ends[0]), *tree.way_up(ends[-1])}):
        above = node_ids[tree.parents[node]].encode() + keys[tree.turns[node]] if node else b""
        node_ids[node] = hashlib.md5(above).hexdigest()
    for node in range(total - 1, 0, -1):
        parent = tree.parents[node]
        counts[parent] += counts[node]
        convs[parent] = convs[node] if convs[parent] is None else min(convs[node], convs[parent])
        if node_ids[node] is None:
            leaves[node] = leaves[node] or 1
            saved_tokens[node] += (counts[node] - 1) * sizes[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved_tokens[parent] += saved_tokens[node]
    parents = [None, *(convs[p] for p in tree.parents[1:])]
    parent_ids = [None, *(node_ids[p] for p in tree.parents[1:])]
    return [tree.depths, convs, parents, counts, children, leaves, saved_tokens, sequences, node_ids, parent_ids, sizes]


def _nodes_of_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def nodes() -> Iterator[pa.RecordBatch]:
        columns = shard_nodes(rows)
        for at in range(0, len(columns[0]), 1 << 16):
            part = [pa.array(c[at : at + (1 << 16)], f.type) for c, f in zip(columns, NODE_ROWS)]
            yield pa.RecordBatch.from_arrays(part, schema=NODE_ROWS)

    rows, held = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append(row)
            held += len(row[0]) // KEY_BYTES
            if held >= SHARD_TURNS:
                yield from nodes()
                rows, held = [], 0
    if rows:
        yield from nodes()


def _completed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merged boundary nodes, deepest first, with what hangs on boundary nodes below them and their own savings."""
    waiting: dict[str, tuple[int, int, int]] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, tokens = waiting.pop(row["node_id"], (0, 0, 0))
            row["n_children"] += children
            row["n_leaves"] = row["n_leaves"] + leaves or 1
            row["saved_tokens"] += tokens + (row["n_convs"] - 1) * row["size"]
            children, leaves, tokens = waiting.get(row["parent_id"], (0, 0, 0))
            waiting[row["parent_id"]] = children + 1, leaves + row["n_leaves"], tokens + row["saved_tokens"]
        yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)


def merged_boundaries(nodes: DataFrame) -> DataFrame:
    """One whole node for each ``node_id``, from its parts in several shards.

    One task adds up the merged nodes, of which each shard has at most two for each
    depth. It holds no more than those whose parents are still to come.
    """
    edges = nodes.where("node_id is not null").groupBy("node_id", "parent_id", "depth", "size")
    sums = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    least = {c: F.min(c).alias(c) for c in ("conv_id", "parent_conv_id", "sequence_id")}
    merged = edges.agg(*sums.values(), *least.values()).select(nodes.columns)
    return merged.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_completed, NODE)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations in ``paths``, from the empty one on, as one node.

    ``paths`` is a saved table as :func:`conversation_paths` returns it. A node has ``conv_id``, the smallest
    conversation that begins with it; ``depth``, its turns; ``parent_conv_id``, its parent's ``conv_id``;
    ``n_convs``, the conversations that begin with it; ``n_children``; ``n_leaves``, the nodes without
    children in its subtree; ``saved_tokens``, the characters of last turns in its subtree that need not be
    processed again for other conversations; and the ``sequence_id`` of the conversations that end
    with it, or null. Without conversations there is no node. One path has to fit into a task.
    """
    spark = paths.sparkSession
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), F.min("sequence_id").alias("sequence_id"))
    n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_turns = distinct.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    n_shards = max(n_shards, n_turns // KEY_BYTES // SHARD_TURNS)
    shards = distinct.repartitionByRange(n_shards, "path").sortWithinPartitions("path")
    nodes = saved(shards.mapInArrow(_nodes_of_shards, NODE), "trie-shards")
    edges = saved(merged_boundaries(nodes), "trie-boundaries")
    n_children = edges.agg(F.sum("n_children")).first()[0] or 0
    parents = edges.select("node_id", F.col("conv_id").alias("found"), F.col("n_children").alias("n_rows"))
    every = nodes.where("node_id is null").unionByName(edges)
    met = look_up(every, "parent_id", parents, "node_id", "n_rows", n_children) if n_children else every.withColumn("found", F.lit(None))
    return met.withColumn("parent_conv_id", F.coalesce("found", "parent_conv_id")).select(COLUMNS)


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("sequence_id", pa.string()), ("ends_sha256", pa.string())])
    current, running = None, None
    for batch in batches:
        done = []
        for sequence, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if sequence == current:
                running.update(b",")
            else:
                if running:
                    done.append((current, running.hexdigest()))
                current, running = sequence, hashlib.sha256()
            running.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*done)], schema=schema)
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([running.hexdigest()])], schema=schema)


def end_digests(paths: DataFrame) -> DataFrame:
    """For each ``sequence_id``, the SHA-256 digest of its ascending conversation ids, joined by commas.

    Ids are sorted and joined in pieces of bounded size, which a running digest takes up one after the other.
    """
    piece = F.floor(F.col("conv_id") / IDS_AT_ONCE)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = paths.groupBy("sequence_id", piece.alias("piece")).agg(ids.alias("ids"))
    ordered = pieces.repartition("sequence_id").sortWithinPartitions("sequence_id", "piece")
    return ordered.select("sequence_id", "ids").mapInArrow(_running_digests, "sequence_id string, ends_sha256 string")


def shared_openings(turns: DataFrame, members: DataFrame) -> DataFrame:
    """The nodes of :func:`prefix_trie`, each with a digest of the conversations that end there."""
    paths = saved(conversation_paths(turns, members), "conversation-paths")
    # Most nodes end no conversation; keys of their own spread them over the tasks.
    alone = F.concat(F.lit("\0"), F.monotonically_increasing_id().cast("string"))
    nodes = prefix_trie(paths).withColumn("_end", F.coalesce("sequence_id", alone)).drop("sequence_id")
    met = nodes.join(end_digests(paths).withColumnRenamed("sequence_id", "_end"), "_end", "left")
    return met.drop("_end").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
