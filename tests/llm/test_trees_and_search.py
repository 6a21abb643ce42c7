"""Manifest, prefix tree and exact search against brute force, on rows made up for the tests.
Conversations and tampered rows are invented."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from docsync.llm import conversation_trie, hash_states, kd_search, merkle_manifest
from docsync.llm.queries import audited_documents, conversation_nodes


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def test_hash_states_resume_where_they_stopped():
    raw = [sha(str(i)) for i in range(40)]
    digests = hash_states.from_bytes(bytes.fromhex("".join(raw)))
    stored = hash_states.to_bytes(hash_states.absorb(hash_states.start(40), digests))
    after = hash_states.absorb(hash_states.from_bytes(stored), digests[:, ::-1])
    got = hash_states.to_bytes(hash_states.finish(after, np.full(40, 2))).hex()
    assert [got[64 * i : 64 * i + 64] for i in range(40)] == [sha(a, b) for a, b in zip(raw, raw[::-1])]
    assert hash_states.to_bytes(hash_states.finish(hash_states.start(1), np.zeros(1))).hex() == sha()


def climb(nodes, at, new, width):
    """Root of ``nodes``, root with ``new`` at place ``at``, and the siblings on the way."""
    siblings = []
    while len(nodes) > 1:
        run, slot = nodes[at // width * width :][:width], at % width
        siblings += [x for i, x in enumerate(run) if i != slot]
        new = sha(*run[:slot], new, *run[slot + 1 :])
        nodes, at = [sha(*nodes[i : i + width]) for i in range(0, len(nodes), width)], at // width
    return nodes[0], new, siblings


@pytest.mark.parametrize("width,held", [(2, 4096), (2, 4), (3, 9)])
def test_manifest(monkeypatch, spark, width, held):
    monkeypatch.setattr(merkle_manifest, "HELD_LEAVES", held)
    rng = random.Random(width)
    rows = [(i, rng.choice([None, "", "é", "en", "en", "en"]), rng.choice([None, "", "text", "ü" * 5000]), rng.choice([None, 1, 2])) for i in range(60)]
    rows += [(7, "en", "text", 1)] * 3 + [(None, "en", None, None), (99, "alone", "x", 1)]
    changed = [(*r, r[3] if r[3] is None or i % 5 else r[3] + 1) for i, r in enumerate(rows)]
    table = spark.createDataFrame(changed, "id long, lang string, text string, n int, n_now int").withColumn("tree", F.lit("x")).repartition(3)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, lang, text, n, now in changed:
        groups.setdefault(lang, []).append((i, sha(*map(field, (i, text, n))), sha(*map(field, (i, text, now)))))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in langs:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    roots = [climb([r[1] for r in groups[g]], 0, "", width)[0] for g in langs]
    want = []
    for place, g in enumerate(langs):
        for at, (i, leaf, now) in enumerate(groups[g]):
            subroot, new, low = climb([r[1] for r in groups[g]], at, now, width)
            root, new, high = climb(roots, place, new, width)
            want.append((i, leaf, subroot, root, sha(*low, *high), new, new == root))
    got = merkle_manifest.audit(table, ["id", "text", "n"], "id", "lang", {"n": "n_now"}, width)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert {w[-1] for w in want} == {True, False}


def test_manifest_of_nothing(spark):
    assert audited_documents(spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")).count() == 0


def nodes_of(conversations):
    members, children, out = {}, {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    for path in sorted(members, key=len, reverse=True):
        below, held = [out[p] for p in children.get(path, [])], members[path]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(path))
        out[path] = (
            min(held), len(path), min(members[path[:-1]]) if path else None, len(held), len(below),
            sum(b[5] for b in below) if below else 1, sum(b[6] for b in below) + (len(held) - 1) * words, sha(ends),
        )
        if path:
            children.setdefault(path[:-1], []).append(path)
    return sorted(out.values(), key=repr)


@pytest.mark.parametrize("held", [4096, 3])
def test_prefix_tree(monkeypatch, spark, held):
    monkeypatch.setattr(conversation_trie, "HELD", held)
    rng = random.Random(held)
    conversations = {c: [("user", f"turn {rng.randrange(2)}\n of  it") for _ in range(rng.randrange(8))] for c in range(40)}
    conversations[100] = conversations[101] = [("", ""), ("user", "long " * 9000)] * 20
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    rows = [(c, None if not i else i, r or None, t or None, "x", "y") for c, i, r, t in rows]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", "y")], "conv_id long, turn long, role string, text string, node string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_nodes(turns, ids)
    assert sorted(map(tuple, got.collect()), key=repr) == nodes_of(conversations)
    assert conversation_nodes(turns.limit(0)).count() == 0


def test_subtree_totals_of_any_shape(spark):
    rng, rows = random.Random(4), []
    shapes = {"chain": lambda i: i - 1, "comb": lambda i: i - 1 if i % 2 else max(0, i - 2), "star": lambda i: 0, "random": lambda i: rng.randrange(max(0, i - 4), i)}
    for name, above in shapes.items():
        parents = [None] + [above(i) for i in range(1, 120)]
        depth, total = [0] * 120, [i + 1 for i in range(120)]
        for i in range(1, 120):
            depth[i] = depth[parents[i]] + 1
        for i in reversed(range(1, 120)):
            total[parents[i]] += total[i]
        rows += [(f"{name}{i}", None if p is None else f"{name}{p}", parents.count(i), rng.randrange(1000), depth[i], i + 1, total[i]) for i, p in enumerate(parents)]
    nodes = spark.createDataFrame(rows, "node string, parent string, children long, path long, depth long, n long, want long")
    got = conversation_trie.subtree_totals(nodes, ["n"]).collect()
    assert {tuple(r) for r in got} == {(r[0], r[6]) for r in rows} and len(got) == len(rows)


@pytest.mark.parametrize("shard", [4096, 50])
def test_best_matches(monkeypatch, spark, shard):
    monkeypatch.setattr(kd_search, "SHARD", shard)
    monkeypatch.setattr(kd_search, "LEAF", 8)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 5))
    rows = [(i, [float(x) for x in np.round(centres[i % 6] * 3 + rng.normal(size=5) * 0.1, 1)]) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(40)] + [(400, [1.0, 2.0]), (401, [2.0, 1.0])]
    odd = [(500, None), (505, []), (510, [1.0, None, 1.0, 1.0, 1.0]), (515, [float("nan")] * 5), (520, [float("inf")] * 5), (None, [1.0] * 5), rows[3], rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x")).repartition(3)
    for k in (7, 400):
        want = []
        for i, v in rows:
            if i % 5 == 0:
                scored = sorted((-sum(int(np.floor(8 * a)) * int(np.floor(8 * b)) for a, b in zip(v, w)), j) for j, w in rows if j != i and len(w) == len(v))
                want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scored[:k])]
        got = kd_search.best_matches(table, F.col("vec_id") % 5 == 0, k, 8)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    assert kd_search.best_matches(table.limit(0), F.lit(True)).count() == 0


def test_scores_beyond_exact_doubles(spark):
    table = spark.createDataFrame([(1, [3.0e8 + 1, 1.0]), (2, [3.0e8, 1.0]), (3, [3.0e8, 2.0]), (4, [1e300, 0.0])], "vec_id long, embedding array<double>")
    got = kd_search.best_matches(table, F.col("vec_id") == 1, 3, 1).collect()
    assert [(r.vec_id, r.score) for r in got] == [(4, 2**63 - 1), (3, (3 * 10**8 + 1) * 3 * 10**8 + 2), (2, (3 * 10**8 + 1) * 3 * 10**8 + 1)]
