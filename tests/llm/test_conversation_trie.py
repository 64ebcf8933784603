"""The prefix tree against a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pitlake.llm import conversation_trie, linked_lists


def plain(turns, conversations):
    """By node (smallest conversation, depth), for turns (conv_id, turn, role, text)."""
    paths = {c: [] for c in conversations}
    for c, _, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        paths[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[tuple(paths[c][:d])].append(c)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        out[convs[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves),
            sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def report(spark, turns, conversations=None):
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id bigint, turn int, role string, text string, depth int")
    convs = conversations and spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    rows = conversation_trie.subtree_report(table, convs).collect()
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows)
    return got


def test_trees_match_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(linked_lists, "LAST", 5)  # so that many rounds are needed
    monkeypatch.setattr(conversation_trie, "CHUNK", 3)
    rng = random.Random(8)
    texts = ["yes", "no it is", None, "", " a\tb "]
    turns = [(c * 7, t, rng.choice(["user", "user", None]), rng.choice(texts[:1 + c % 5]))
             for c in range(90) for t in range(rng.randint(0, 6))]
    turns += [(c, t, "user", "same") for c in range(1000, 1060) for t in range(3)]  # copies
    turns += [(2000, t or None, "user", "same") for t in range(60)]  # a long one on the same path
    conversations = sorted({t[0] for t in turns} | {c * 7 for c in range(90)})
    assert report(spark, turns, conversations) == plain(turns, conversations)


def test_small_tables(spark):
    assert report(spark, []) == {}
    none = hashlib.sha256(b"5").hexdigest()
    assert report(spark, [], [5]) == {(5, 0): (None, 1, 0, 1, 0, none)}
    rows = [(3, 1, "user", "a b")] * 2 + [(None, 1, "user", "a b")]  # a repeated row is a repeated turn
    assert report(spark, rows) == plain(rows[:2], [3])
