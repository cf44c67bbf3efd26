"""Repairs and tries of conversations against brute force. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from sluice.llm import conversation_repair, conversation_trie

GRAMMAR = re.compile("(s?(ua)+)?")


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits of rows (role initial, fault), found by trying all."""
    inserts = [("", ""), ("I", "u"), ("I", "a"), ("II", "ua"), ("II", "au")]
    steps = []
    for initial, fault in rows:
        extra = 3 * (fault == "truncated")
        ways = [(4, "D", "")]
        if fault not in ("blank", "duplicate"):
            ways += [(extra, "K", initial), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        steps.append([(3 * len(i) + cost, i + edit, roles + role) for i, roles in inserts for cost, edit, role in ways])
    steps.append([(3 * len(i), i, roles) for i, roles in inserts])
    found = (tuple(map(sum, [[w[0] for w in ways]])) + ("".join(w[1] for w in ways), "".join(w[2] for w in ways)) for ways in itertools.product(*steps))
    return min((cost, edits) for cost, edits, roles in found if GRAMMAR.fullmatch(roles))


def test_repairs_are_the_cheapest():
    rng = random.Random(1)
    for n in (0, 1, 2, 2, *[3] * 40):
        rows = [(rng.choice("suuaa "), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n)]
        graph = conversation_repair.StackGraph()
        for initial, fault in rows:
            graph.push(initial if initial in "sua" else "", fault)
        assert graph.cheapest() == cheapest(rows)


def test_repaired_conversations(spark):
    long = [(9, t, "user" if t % 2 else "assistant", f"turn {t}.") for t in range(1, 20_001)]
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Hello!\n"), (1, None, None, None),
        (2, 3, "assistant", "Yes."), (3, 0, "", " "), (None, 0, "user", "x."), *long,
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"audit": F.lit("x"), "cost": F.lit("y")})
    plans = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.plan_repairs(turns).collect()}
    assert plans == {1: (2, 1, 1, 0, 2, 8, "DKKDK"), 2: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 1, 0, 0, 0, 4, "D"), 9: (0, 0, 0, 0, 0, 0, "K" * 20_000)}
    repaired = defaultdict(list)
    for r in conversation_repair.repair_conversations(turns).orderBy("conv_id", "turn").collect():
        assert r["turn"] == len(repaired[r["conv_id"]])
        repaired[r["conv_id"]].append((r["edit"], r["role"], r["text"]))
    assert repaired.pop(9)[-1] == ("K", "assistant", "turn 20000.")
    assert repaired == {
        1: [("K", "system", "Be kind."), ("K", "user", "Hi."), ("K", "assistant", "Hello!\n")],
        2: [("I", "user", ""), ("K", "assistant", "Yes.")],
    }
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversation_repair.repair_digests(turns).collect()}
    assert digests[2] == hashlib.sha256(b"user:\nassistant:Yes.").hexdigest() and digests[3] == hashlib.sha256(b"").hexdigest()
    assert conversation_repair.repair_digests(turns.limit(0)).isEmpty() and conversation_repair.repair_conversations(turns.limit(0)).isEmpty()


def all_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return {
        (
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


def test_trie_matches_all_prefixes(spark, monkeypatch):
    rng = random.Random(3)
    conversations = {i * 7: [(rng.choice(["user", ""]), rng.choice(["é", "b", "long text"])) for _ in range(rng.randint(0, 5))] for i in range(300)}
    conversations |= {5000 + i: [("user", "same")] * 40 for i in range(60)}
    rows = [(c, t, role or None, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = all_nodes(conversations)
    nodes = conversation_trie.conversation_trie(turns, ids).collect()
    assert len(nodes) == len(want) and {tuple(r) for r in nodes} == want
    assert conversation_trie.conversation_trie(turns.limit(0)).isEmpty()


def test_small_shards_give_the_same_nodes():
    import numpy as np
    import pandas as pd

    frame = pd.DataFrame({"conv_id": range(3000), "digests": [np.arange(i % 3) for i in range(3000)]})
    assert [len(s) for s in conversation_trie._shards(iter([frame]))] == [1024, 1024, 952]
    index = conversation_trie.Bitmaps([[1, 2], [1], [1, 2], [3]])
    assert [(members, depth, parent) for members, depth, parent, _ in index.nodes()] == [(15, 0, -1), (8, 1, 0), (7, 1, 0), (5, 2, 2)]
