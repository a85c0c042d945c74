import hashlib
import random
from collections import defaultdict

import pytest

from telemetra.llm.conversation_trie import end_list_digests, end_lists, trie_nodes, whole_sequences
from telemetra.operators import joins


def plain_trie(conversations):
    """Every node with all its members, as its definition says."""
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv_id)
    rows = []
    for node, convs in members.items():
        below = [v for v in members if v[:len(node)] == node]
        inner = {v[:-1] for v in members if v}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(v) == len(node) + 1 for v in below),
                     sum(v not in inner for v in below), sum((len(members[v]) - 1) * len(v[-1][1].encode()) for v in below if v),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("few", [True, False])
def test_nodes_equal_those_of_all_prefixes(spark, monkeypatch, few):
    if not few:  # as if there were too many nodes to send to every task
        monkeypatch.setattr(joins, "row_count_at_most", lambda df, bound: False)
    rng = random.Random(3)
    # The turns are made up for the test.
    said = [("user", "hi"), ("assistant", "é"), (None, "hi"), ("user", None), ("us", "erhi")]
    conversations, rows = {}, []
    for conv_id in rng.sample(range(5000), 120):
        turns = [rng.choice(said[:rng.randrange(1, 6)]) for _ in range(rng.randrange(7))]
        if rng.random() < 0.3:
            turns = said[:3]
        conversations[conv_id] = [(r or "", t or "") for r, t in turns]
        rows += [(conv_id, None if i == 0 else 2 * i, r, t, "x") for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, path string")
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    whole = whole_sequences(turns, named)
    nodes = trie_nodes(whole).join(end_list_digests(end_lists(whole)), "node", "left").collect()
    none = hashlib.sha256(b"").hexdigest()
    got = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.ends_sha256 or none) for r in nodes]
    assert sorted(got, key=repr) == plain_trie(conversations)


def test_no_conversations(spark):
    empty = whole_sequences(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert trie_nodes(empty).count() == 0 and end_list_digests(end_lists(empty)).count() == 0
