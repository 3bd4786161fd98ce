"""Near duplicates by b-bit MinHash: groups of texts that share most of their word shingles.

1. Each text's set of shingles is hashed to minima. Of these only two low bits
   each are retained, packed into a signature of 64 bytes, and hashes of several minima,
   the bands. Texts with the same set are one class from here on.
2. Classes are sorted by band value, so that those with an equal band stand together, and
   those that stand together are paired. A large group is spread over many tasks, and
   most of its members are paired only with the first one: another one for each band.
3. Counting equal bits in two signatures gives a similarity, corrected for bits
   that are equal by chance. Clearly different pairs go.
4. The others are confirmed on the full sets: first each class's most similar partner,
   then the pairs between groups that are still apart. Confirmed links are contracted
   to connected components.
5. A text may still be similar to some member of a large group of equal bands that it was
   not paired with. So the members of such groups are matched by their rarest shingles: two
   similar sets always share one of these, while a passage that thousands of texts hold is not
   among them. Components that meet there are compared text by text, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.batches import measure_texts
from quire.llm.saved import as_one, look_up, saved, split_by_membership
from quire.llm.shingles import MinHash, WordHashes, shingle_set
from quire.sources.tables import table

LEAST_PERCENT = 75  # size of the intersection to that of the union
# Two sets that are just similar enough share none of the bands with a chance of 1 in 800,000.
BANDS, ROWS_PER_BAND = 50, 5
HASHES = 256
BITS = 2  # retained of each minimum, from FIRST_BIT on; lower ones differ too little between hash functions
FIRST_BIT = 8
# Estimates are off by 0.033 for sets that are just similar enough (one standard deviation).
LEAST_ESTIMATE = 0.58
ALL_PAIRS = 8  # members of a group that are paired each with each; further ones with the first
ELEMENT_BYTES = 5  # kept of each shingle's hash to compare full sets

BLOCK = 500  # members of a group, and texts close to it, that are compared in one task
RARITY_BITS = 20  # of a shingle's hash, by which its frequency is counted

_WORDS = HASHES // 64  # of 64 bits, for each retained bit


def _sketcher() -> Callable[[list[bytes]], list[tuple]]:
    """A function from texts to their number of shingles, class, signature and bands."""
    words, minhash = WordHashes(), MinHash(HASHES)

    def sketch(text: bytes) -> tuple:
        elements = shingle_set(text, words)
        if not len(elements):
            return 0, None, None, None
        minima = minhash.minima(elements)
        bits = [np.packbits((minima >> np.uint32(FIRST_BIT + b)) & np.uint32(1)).view("<i8").tolist() for b in range(BITS)]
        return len(elements), class_of(elements), sum(bits, []), minima[: BANDS * ROWS_PER_BAND].tobytes()

    return lambda texts: [sketch(t) for t in texts]


def class_of(elements: np.ndarray) -> int:
    """A 64-bit number for a set of shingles, equal for equal sets."""
    return xxhash.xxh3_64_intdigest(elements.tobytes()) - (1 << 63)


def _band_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each class and band: the band's value, another one to order by, and the class."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            minima = np.frombuffer(b"".join(part.column(1).to_pylist()), "<u4").reshape(-1, BANDS, ROWS_PER_BAND)
            values = np.tile(np.arange(BANDS, dtype=np.uint64), (len(minima), 1))
            for row in range(ROWS_PER_BAND):
                values = (values ^ (values >> np.uint64(29))) * factor + minima[:, :, row]
            values ^= values >> np.uint64(32)
            columns = values, np.roll(values, 1, 1), np.repeat(part.column(0).to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(c.reshape(-1).view(np.int64)) for c in columns], names=["band", "next", "class"])


def pair_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of classes with an equal band, from rows in the order of bands.

    Members of groups in which not all are paired with each other are also paired with themselves,
    and so are those of the first and the last group, which may go on in another partition.
    """
    edge = None  # the first group's band
    bands, classes, starts = (np.zeros(0, np.int64) for _ in range(3))  # the last rows of the batch before
    for batch in batches:
        before = len(bands)
        bands = np.concatenate([bands, batch.column(0).to_numpy()])
        classes = np.concatenate([classes, batch.column(1).to_numpy()])
        new = np.ones(len(bands), bool)
        new[1:] = bands[1:] != bands[:-1]
        place = np.arange(len(bands))
        first = np.maximum.accumulate(np.where(new, place, 0))
        leaders, position = classes[first], place - first
        if before:  # the group at the start may have begun earlier
            same = bands == bands[0]
            leaders[same], position[same] = starts[0], position[same] + starts[1]
        fresh = place >= before
        edge = bands[0] if edge is None and len(bands) else edge
        rows = np.flatnonzero(fresh & (bands == edge)) if edge is not None else place
        found = [(classes[rows], classes[rows])]
        for back in range(1, ALL_PAIRS):
            rows = np.flatnonzero(fresh & (position >= back) & (position < ALL_PAIRS))
            found.append((classes[rows - back], classes[rows]))
        rows = np.flatnonzero(fresh & (position >= ALL_PAIRS))
        found += [(leaders[rows], classes[rows]), (classes[rows], classes[rows])]
        rows = np.flatnonzero(fresh & (position == ALL_PAIRS))
        found += [(classes[rows - back], classes[rows - back]) for back in range(1, ALL_PAIRS + 1)]
        a, b = (np.concatenate(side) for side in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
        keep = max(len(bands) - ALL_PAIRS, 0)
        starts = np.array([leaders[keep], position[keep]]) if len(bands) else starts
        bands, classes = bands[keep:], classes[keep:]
    last = pa.array(classes[bands == bands[-1:]] if len(bands) else classes)
    yield pa.RecordBatch.from_arrays([last, last], names=["a", "b"])


def candidate_pairs(classes: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of classes that share a band, and ``a`` = ``b`` for those not paired with all that do."""
    rows = classes.select("class", "bands").mapInArrow(_band_values, "band bigint, next bigint, class bigint")
    ordered = rows.repartitionByRange("band", "next").sortWithinPartitions("band", "next", "class")
    return ordered.select("band", "class").mapInArrow(pair_neighbours, "a bigint, b bigint").distinct()


def estimated_similarity(a: str, b: str) -> Column:
    """The share of equal minima by two signatures, corrected for retained bits that are equal by chance."""
    differ = [
        F.bit_count(
            sum_or([F.col(a)[bit * _WORDS + w].bitwiseXOR(F.col(b)[bit * _WORDS + w]) for bit in range(BITS)])
        )
        for w in range(_WORDS)
    ]
    equal = 1 - sum(differ[1:], differ[0]) / HASHES
    by_chance = 0.5**BITS
    return (equal - by_chance) / (1 - by_chance)


def sum_or(values: list[Column]) -> Column:
    """The bits that are set in any of ``values``."""
    total = values[0]
    for value in values[1:]:
        total = total.bitwiseOR(value)
    return total


def with_both(pairs: DataFrame, facts: DataFrame, fact: str) -> DataFrame:
    """``pairs`` plus a ``fact`` about either class, as ``of_a`` and ``of_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(facts.select(F.col("class").alias(side), F.col(fact).alias(f"of_{side}")), side)
    return pairs


def packed(elements: np.ndarray) -> bytes:
    """The first bytes of each 64-bit number, the most significant ones first."""
    return elements.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :ELEMENT_BYTES].tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    wide = np.zeros((len(raw) // ELEMENT_BYTES, 8), np.uint8)
    wide[:, :ELEMENT_BYTES] = np.frombuffer(raw, np.uint8).reshape(-1, ELEMENT_BYTES)
    return wide.reshape(-1).view(">u8").astype(np.uint64)


def are_similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the intersection of two sets of distinct numbers is large enough against their union."""
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= LEAST_PERCENT * (len(both) - shared)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = batch.column(2), batch.column(3)
        same = [are_similar(_unpacked(a.as_py()), _unpacked(b.as_py())) for a, b in zip(*sides)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(same, pa.bool_()))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar."""
    whole = with_both(pairs.select("a", "b"), sets, "elements")
    return whole.select("a", "b", "of_a", "of_b").mapInArrow(_confirm, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """The connected component of every class in ``links``: ``class`` and ``root``, equal within a component.

    In each round every class joins the neighbour that comes first in a random order,
    and links are drawn between what has joined, which leaves a fraction of them.
    """
    roots, left = None, links
    while not left.isEmpty():
        ends = left.select("a", "b").unionAll(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        by_chance = F.min(F.struct(F.xxhash64("b").alias("order"), F.col("b").alias("class")))
        first = F.least(F.struct(F.xxhash64("a").alias("order"), F.col("a").alias("class")), F.col("first"))
        joined = ends.groupBy("a").agg(by_chance.alias("first")).select(F.col("a").alias("class"), first["class"].alias("root"))
        joined = saved(joined, "joined-classes")
        if roots is None:
            roots = joined
        else:
            further = joined.select(F.col("class").alias("root"), F.col("root").alias("further"))
            roots = roots.join(further, "root", "left").select("class", F.coalesce("further", "root").alias("root"))
        met = with_both(left.select("a", "b"), joined, "root").where("of_a != of_b")
        left = saved(met.select(F.least("of_a", "of_b").alias("a"), F.greatest("of_a", "of_b").alias("b")).distinct(), "links-left")
    return links.select(F.col("a").alias("class"), F.col("b").alias("root")).limit(0) if roots is None else saved(roots, "roots")


def one_set_per_class(sets: DataFrame, needed: DataFrame) -> DataFrame:
    """``class`` and ``elements`` of the rows whose ``key`` and class are ``needed``, without further rows of the same class."""
    wanted = needed.select(F.col("class").alias("_class"), "first_key")
    is_wanted = (F.col("class") == F.col("_class")) & F.col("key").eqNullSafe(F.col("first_key"))
    return sets.join(wanted, is_wanted, "left_semi").groupBy("class").agg(F.first("elements").alias("elements"))


def linked_classes(docs: DataFrame, key: str, text: str, classes: DataFrame) -> DataFrame:
    """The component of every class that is similar to another one: ``class`` and ``root``."""
    met = saved(candidate_pairs(classes), "classes-with-equal-bands")
    crowded = met.where("a = b").select(F.col("a").alias("class"))
    pairs = with_both(met.where("a < b"), classes, "signature")
    pairs = pairs.withColumn("similarity", estimated_similarity("of_a", "of_b")).where(F.col("similarity") >= LEAST_ESTIMATE)
    pairs = saved(pairs.select("a", "b", "similarity"), "similar-pairs")
    ends = pairs.unionAll(pairs.select("b", "a", "similarity"))

    # The full sets of only those texts that have a candidate.
    in_pairs = ends.select(F.col("a").alias("class")).unionAll(crowded).distinct()
    needed = saved(classes.join(in_pairs, "class", "left_semi").select("class", "first_key"), "texts-to-compare")
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    texts, _ = split_by_membership(texts, "key", needed, "first_key")

    def start() -> Callable[[list[bytes]], list[tuple]]:
        words = WordHashes()

        def full_set(text: bytes) -> tuple:
            elements = shingle_set(text, words)
            return class_of(elements), packed(elements)

        return lambda texts: [full_set(t) for t in texts]

    sets = measure_texts(texts, ["key"], "text", "class bigint, elements binary", start)
    sets = saved(one_set_per_class(sets, needed), "full-sets")

    closest = ends.groupBy("a").agg(F.max(F.struct("similarity", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    closest = closest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = saved(confirmed(closest, sets), "links")
    roots = components(links)
    apart = with_roots(pairs.select("a", "b"), roots).where("root_a != root_b").join(closest, ["a", "b"], "left_anti")
    links = saved(links.unionAll(confirmed(apart.select("a", "b"), sets)), "links")
    roots = components(links)
    more = saved(links_between_groups(crowded, roots, sets), "links")
    return roots if more.isEmpty() else components(links.unionAll(more))


def _compare_all(rows: pa.Table) -> pa.Table:
    """A link to the first similar member of a group, for each of the texts close to it."""
    close, members = rows.filter(rows.column("is_close")), rows.filter(pc.invert(rows.column("is_close")))
    sets = [[_unpacked(raw.as_py()) for raw in side.column("elements")] for side in (close, members)]
    found: list[tuple[int, int]] = []
    if all(sets):
        sizes = np.array([len(s) for s in sets[1]])
        values, numbers = np.unique(np.concatenate(sets[1]), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        names = members.column("class").to_pylist()
        for name, own in zip(close.column("class").to_pylist(), sets[0]):
            at = np.minimum(np.searchsorted(values, own), len(values) - 1)
            shared_values = np.zeros(len(values), np.int64)
            shared_values[at[values[at] == own]] = 1
            shared = np.add.reduceat(shared_values[numbers], starts)
            similar = 100 * shared >= LEAST_PERCENT * (sizes + len(own) - shared)
            if similar.any():
                found.append((name, names[int(similar.argmax())]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << RARITY_BITS, np.int64)
    for batch in batches:
        for raw in batch.column(0):
            np.add.at(total, _places(_unpacked(raw.as_py())), 1)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["place", "n"])


def _places(elements: np.ndarray) -> np.ndarray:
    return (elements >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def rarest_shingles(elements: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a set of which a similar set must hold one, rarest first, and each one's reach.

    All sets are put in the same order. If the first shingle that two sets share stands at place i of
    one with n shingles, they share n - i at most. So the other one can only be similar with up to
    (n - i) (1 + t) / t - n shingles, where t is the least similarity: this is the reach. It is too
    short for any similar set from some place on, and those shingles are left out.
    """
    n = len(elements)
    reach = (100 + LEAST_PERCENT) * (n - np.arange(n)) // LEAST_PERCENT - n
    reach = reach[100 * reach >= LEAST_PERCENT * n]
    return elements[np.lexsort((elements, frequency[_places(elements)]))][: len(reach)], reach


def groups_that_meet(members: DataFrame) -> DataFrame:
    """Pairs of different roots whose members (``class``, ``root``, ``elements``) may be similar; none that are is left out."""
    counted = members.select("elements").mapInArrow(_count_shingles, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    frequency = np.zeros(1 << RARITY_BITS, np.int64)
    counts = counted.toArrow()  # one row a place at most
    frequency[counts.column("place").to_numpy()] = counts.column("n").to_numpy()
    shared = members.sparkSession.sparkContext.broadcast(frequency)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [_unpacked(raw.as_py()) for raw in part.column(1)]
                found = [rarest_shingles(elements, shared.value) for elements in sets]
                lengths = [len(reach) for _, reach in found]
                columns = [
                    np.concatenate([ordered for ordered, _ in found]).view(np.int64),
                    np.repeat(part.column(0).to_numpy(), lengths),
                    np.repeat([len(elements) for elements in sets], lengths),
                    np.concatenate([reach for _, reach in found]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "root", "size", "reach"])

    rows = members.select("root", "elements").mapInArrow(rarest, "shingle bigint, root bigint, size bigint, reach bigint")
    as_smaller = F.min(F.when(F.col("size") <= F.col("reach"), F.col("size"))).alias("as_smaller")
    bounds = [as_smaller, F.min("size").alias("least"), F.max("size").alias("most"), F.max("reach").alias("reach")]
    met = saved(rows.groupBy("shingle", "root").agg(*bounds), "rarest-shingles")
    smaller = met.where("as_smaller is not null").select("shingle", F.col("root").alias("a"), "as_smaller", F.col("reach").alias("reach_a"))
    larger = met.select("shingle", F.col("root").alias("b"), "least", F.least("most", "reach").alias("limit"))
    near = smaller.join(larger, "shingle").where("a != b and as_smaller <= limit and least <= reach_a")
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def links_between_groups(crowded: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """All further links between the ``crowded`` classes, at least one for each two components that are similar somewhere.

    Of two components that meet, each text of the smaller one is compared with each of the larger
    one. Both sides are cut into blocks, so that no two large groups meet in one task.
    """
    members = crowded.join(roots, "class", "left").select("class", F.coalesce("root", "class").alias("root"))
    members = saved(members, "crowded-classes")
    sizes = saved(members.groupBy("root").agg(F.count(F.lit(1)).alias("size")), "group-sizes")
    near = groups_that_meet(members.join(sets, "class"))
    for side in ("a", "b"):
        near = near.join(sizes.select(F.col("root").alias(side), F.col("size").alias(f"size_{side}")), side)
    a_first = F.struct("size_a", "a") < F.struct("size_b", "b")
    near = near.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("own"), F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("root"))
    near = saved(near, "groups-that-meet")
    close = near.join(members.select("class", F.col("root").alias("own")), "own").select("class", "root")

    def block(n: Column) -> Column:
        return F.pmod(F.xxhash64("class"), F.ceil(n / BLOCK))

    def each_block(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(n / BLOCK) - 1))

    groups = close.groupBy("root").agg(F.count(F.lit(1)).alias("n_near")).join(sizes, "root")
    close = close.join(groups, "root")
    close = close.select(
        "class", "root", block(F.col("n_near")).alias("part"), each_block(F.col("size")).alias("block"), F.lit(True).alias("is_close")
    )
    members = members.join(groups, "root")
    members = members.select(
        "class", "root", each_block(F.col("n_near")).alias("part"), block(F.col("size")).alias("block"), F.lit(False).alias("is_close")
    )
    rows = close.unionAll(members).join(sets, "class")
    return rows.groupBy("root", "part", "block").applyInArrow(_compare_all, "a bigint, b bigint")


def with_roots(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """``pairs`` plus the components of both classes, ``root_a`` and ``root_b``."""
    for side in ("a", "b"):
        of = roots.select(F.col("class").alias(side), F.col("root").alias("_root"))
        pairs = pairs.join(of, side, "left").withColumn(f"root_{side}", F.coalesce("_root", side)).drop("_root")
    return pairs


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near duplicates of every row: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their sets of five-word shingles are similar enough, and
    ``component_id`` is the smallest key that can be reached over links. The row with that
    key is kept. A null text, or one without words, has no shingles and stands alone, as
    its own component. Repeated rows share their verdict; rows with a null key take part,
    and are not kept if their component has a key; an empty table gives an empty one; other
    columns don't matter.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    fields = "n_shingles bigint, class bigint, signature array<bigint>, bands binary"
    sketches = saved(measure_texts(rows, ["key"], "text", fields, _sketcher), "sketches")
    one_each = [F.min("key").alias("first_key"), F.count(F.lit(1)).alias("n_rows"), *(F.first(c).alias(c) for c in ("signature", "bands"))]
    classes = saved(sketches.where("class is not null").groupBy("class").agg(*one_each), "shingle-classes")
    roots = linked_classes(docs, key, text, classes)

    of_class = classes.select("class", "first_key", "n_rows").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = of_class.groupBy("root").agg(F.min("first_key").alias("component_id"))
    facts = of_class.join(smallest, "root").select(F.col("class").cast("string").alias("class"), "component_id", "n_rows")
    facts = saved(facts, "components")
    total = facts.agg(F.sum("n_rows")).first()[0] or 0
    members = sketches.select("key", "n_shingles", F.col("class").cast("string").alias("class"))
    met = look_up(members, "class", facts, "class", "n_rows", total)
    component = F.when(F.col("class").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return met.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns; only suspects are shuffled."""
    judged = near_duplicates(docs, key, text).where("not kept").select(F.col(key).alias("_dropped"))
    dropped = saved(judged, "near-duplicates")
    rows = docs.select(as_one(docs).alias("row"), F.col(f"`{key}`").alias("key"))
    suspects, others = split_by_membership(rows, "key", dropped, "_dropped")
    suspects = suspects.join(dropped, F.col("key").eqNullSafe(F.col("_dropped")), "left_anti")
    return others.unionAll(suspects).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))
