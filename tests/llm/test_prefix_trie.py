import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quire.llm import prefix_trie as pt

TURNS = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(conversations):
    """All nodes, found by listing every opening of every conversation."""
    members = defaultdict(list)
    for conv, path in conversations.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, tokens = Counter(), Counter()
    for path, convs in members.items():
        own = (len(convs) - 1) * len(path[-1][1]) if path else 0
        for depth in range(len(path) + 1):
            tokens[path[:depth]] += own
            leaves[path[:depth]] += not children[path]
    nodes = []
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == path)
        parent = min(members[path[:-1]]) if path else None
        nodes.append(
            (min(convs), len(path), parent, len(convs), children[path], leaves[path], tokens[path], hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(nodes, key=repr)


def conversations():
    """Made-up conversations: shared openings, copies, empty turns, a long one, and some without turns."""
    rng = random.Random(3)
    found = {c: tuple((rng.choice(["user", ""]), rng.choice(["", "a", "bc", "é🙂"])) for _ in range(rng.randrange(6))) for c in range(500)}
    hot = (("system", "be kind"), ("user", "hello"))
    found |= {c: hot for c in range(70_000, 70_300)}
    found |= {c: (*hot, ("assistant", f"answer {c % 40}")) for c in range(900_000, 900_200)}
    long = tuple(("user", f"turn {i}") for i in range(300))
    return found | {-5: long, -4: long[:250], 10**12: (*long, ("user", "end"))}


def table(spark, found):
    rows = [(c, i - 1 if i else None, role or None, text or None) for c, path in found.items() for i, (role, text) in enumerate(path)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in found], "conv_id bigint")
    return spark.createDataFrame(rows, TURNS), ids


def test_nodes_equal_a_plain_trie(spark):
    found = conversations()
    turns, ids = table(spark, found)
    extra = turns.withColumns({"key": F.lit("x"), "path": F.lit(1), "at": F.lit(2)})
    got = sorted((tuple(r) for r in pt.shared_openings(extra, ids.unionAll(ids)).collect()), key=repr)
    assert got == plain_trie(found)


def test_no_conversations_and_none_with_turns(spark):
    turns, ids = table(spark, {3: (), 1: ()})
    assert [tuple(r) for r in pt.shared_openings(turns, ids).collect()] == plain_trie({3: (), 1: ()})
    assert pt.shared_openings(turns, ids.limit(0)).collect() == []


def test_the_search_tree_stays_shallow():
    tree = pt.SearchTree()
    ends = tree.insert_sorted([[turn] for turn in range(1023)])
    assert [tree.turns[end] for end in ends] == list(range(1023))

    def height(node):
        return 1 + max(height(n) for n in (tree.lower[node], tree.higher[node])) if node else 0

    assert height(tree.below[0]) == 10
