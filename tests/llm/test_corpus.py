"""Corpus operators against brute force, on small rows made up for the tests. Credentials,
benchmark items and documents are invented."""

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docsync.llm import decontaminate, embedding_join, hilbert_shards, jaccard_join, mixing, quality, secret_ledger, substring_dedup, training_order, url_rules
from docsync.llm.queries import text_form

DOCS = "doc_id long, text string, label string, component string, score string, shard string, _cell string"


def made_up_texts(seed=1):
    """Copies, near copies, shared passages, and null, empty, blank, repeated and long texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [[rng.choice(vocabulary) for _ in range(rng.choice([5, 60, 120, 200]))] for _ in range(25)]
    passage = [rng.choice(vocabulary) for _ in range(70)]
    texts = [None, "", " \n ", "a", "a", "x " * 300, "word " * 20_000]
    for words in base:
        near = list(words)
        near[rng.randrange(len(near))] = "Changed"
        texts += [" ".join(words), " ".join(words).upper(), " ".join(near), " ".join(words[:30] + passage + words[30:]), " ".join(passage[:50] + words)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "l", "c", "s", "h", "x") for i, t in texts], DOCS).repartition(3)


def component_of(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


@pytest.mark.parametrize("size,similar,block", [(3, (90, 100), 1000), (5, (80, 100), 1000), (5, (80, 100), 4)])
def test_similar_groups(monkeypatch, docs, texts, size, similar, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block)
    sets = {}
    for i, t in texts:
        words = (t or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and len(sets[a] & sets[b]) * similar[1] >= len(sets[a] | sets[b]) * similar[0]]
    want = {(i, len(sets[i]), c) for i, c in component_of(sets, links).items()}
    assert len(links) > 20
    assert {tuple(r) for r in jaccard_join.similar_groups(docs, size, similar).collect()} == want


def test_common_shingles_count_every_document(spark):
    rows = [(i, f"one two three w{i} x{i} y{i}" if i % 400 == 0 else f"u{i} v{i} w{i} x{i}") for i in range(12_000)]
    common = jaccard_join._common_shingles(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), len(rows), 3)
    shared = next(jaccard_join.shingle_sets(jaccard_join.split_words(pa.array(["one two three"])), 3))
    assert common[jaccard_join._bucket(shared)].all() and common.sum() == 1


def test_texts_that_only_share_passages_are_not_compared(monkeypatch, spark):
    passage = lambda k: [f"p{k}_{i}" for i in range(10)]
    texts = [(i, " ".join([*passage(i), *(f"w{i}_{k}" for k in range(60)), *passage(i + 1)])) for i in range(100)]
    texts += [(100 + i, text + " end") for i, text in texts[:10]]
    compared, links = [], jaccard_join._links
    monkeypatch.setattr(jaccard_join, "_links", lambda docs, members, *a: compared.append(members.count()) or links(docs, members, *a))
    found = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 100 for i in range(110)}
    assert compared == [20]


@pytest.mark.parametrize("paired,compared", [(1, 30_000), (1, 1), (3, 6)])
def test_frequent_shingles_lose_no_near_copies(monkeypatch, docs, paired, compared):
    want = {tuple(r) for r in jaccard_join.similar_groups(docs).collect()}
    monkeypatch.setattr(jaccard_join, "PAIRED", paired)
    monkeypatch.setattr(jaccard_join, "COMPARED", compared)
    assert {tuple(r) for r in jaccard_join.similar_groups(docs).collect()} == want


def test_repeated_passages(docs, texts):
    first, want = {}, {}
    for i, t in texts:
        words = (t or "").split()
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    for i, t in texts:
        words = (t or "").split()
        gone = {j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(k, k + 50)}
        left = " ".join(w for j, w in enumerate(words) if j not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(left.encode()).hexdigest(), left)
    assert {r[0]: tuple(r[1:]) for r in substring_dedup.drop_repeated_passages(docs).collect()} == want


def test_windows_of_a_common_anchor_are_dealt_out_and_not_held(spark):
    read = []

    def batches():
        for b in range(50):
            read.append(b)
            yield pa.RecordBatch.from_pylist([{"a": 7, "b": b, "doc_id": i, "spread": False, "found": None, "check": None} for i in (1, 2)], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("doc_id", pa.int64()), ("spread", pa.bool_()), ("found", pa.binary()), ("check", pa.binary())])
    found = (out for out in substring_dedup._meet(batches(), False) if out.num_rows)
    assert next(found)["doc_id"].to_pylist() == [2] and len(read) < 5
    assert sum(out.num_rows for out in found) == 49
    windows = spark.range(100).selectExpr("7L a", "id div 2 b", "id doc_id", "false spread", "binary(null) found", "binary(null) check")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        assert substring_dedup._earlier(windows, False).select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.unset(setting)


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = [(i, [float(x) for x in centres[i % 40] + rng.normal(size=16) * 0.25], i % 3) for i in range(1500)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] + [1.0] * 15, 1), (2003, [1.0] * 16, None), (2004, [1.0, 2.0], 1), (2005, [2.0, 4.0], 1)]
    got = {r.vec_id: r for r in embedding_join.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    links = []
    for label in range(3):
        ids = [i for i, _, g in rows if g == label]
        x = np.array([units[i] for i in ids])
        links += [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(x @ x.T >= 0.93, 1)))]
    links.append((2004, 2005))
    n = np.bincount(np.array(links).ravel(), minlength=2006)
    component = component_of([i for i, *_ in rows + odd], links)
    assert len(links) > 1000
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (n[i], c, c == i) for i, c in component.items()}


def test_hilbert_curve_visits_neighbours(spark):
    grid = spark.range(512).select(*[F.shiftright("id", 3 * i).bitwiseAND(7).alias(c) for i, c in enumerate("xyz")])
    cells = [r[:3] for r in grid.withColumn("at", hilbert_shards.hilbert_index([F.col(c) for c in "xyz"], 3)).orderBy("at").collect()]
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(cells, cells[1:]))


def test_shards_are_even_and_gapless(docs, texts):
    rows = hilbert_shards.curve_shards(docs, ["text", "doc_id"], "doc_id", 7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(texts) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hilbert_shards.curve_shards(docs.limit(0), ["text"], "doc_id").count() == 0


def test_benchmark_leaks(spark, docs):
    rng = random.Random(5)
    items = [(i, " ".join(rng.choice("ABCDEFGH") + str(rng.randrange(900)) for _ in range(24)), "the answer %d is here" % i) for i in range(60)]
    holding = [(1000 + i, f"before {q.lower()}, {a}. " + "after " * (i * 40)) for i, q, a in items[:9]]
    holding += [(2000, items[10][1]), (2001, items[11][2]), (2002, None)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(holding, "doc_id long, text string"))
    found = decontaminate.benchmark_leaks(both, spark.createDataFrame(items + [(99, None, "")], "item_id long, question string, answer string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1000 + i, i) for i in range(9)]


def test_training_order(docs, texts):
    for total in (1, 2, 5, 1000):
        assert sorted(training_order.slot_of(np.arange(total), total, 3)) == list(range(total))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = training_order.training_order(docs, ranks, length=64).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows))) and {len(r.tokens) for r in rows} == {128}
    assert sum(r.n_tokens < 64 for r in rows) <= docs.rdd.getNumPartitions()
    encoder, pieces = training_order.byte_pair_encoder(open(ranks, "rb").read()), {}
    for r in rows:
        ids, at = np.frombuffer(r.tokens, "<u2").tolist(), 0
        for span in r.spans:
            pieces.setdefault(span.doc_id, []).append((span.doc_start, ids[at : at + span.n_tokens]))
            at += span.n_tokens
        assert at == r.n_tokens and set(ids[at:]) <= {encoder.n_vocab}
    assert {i: encoder.decode(sum((x for _, x in sorted(p)), [])[:-1]) for i, p in pieces.items()} == {i: t or "" for i, t in texts}


def test_long_runs_of_blanks_are_encoded_as_part_of_their_text():
    encoder = training_order.byte_pair_encoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read())
    blanks = " " * 70_000
    for text in (f"a{blanks}b", f"a{blanks}\n", f"{blanks}\nb {blanks}", blanks, "a  b \n\n c  "):
        assert sum(training_order.encode(encoder, text), []) == encoder.encode_ordinary(text)
    text = "a" + " " * 1_000_000 + "b" + "\n" * 1_000_000
    assert encoder.decode(sum(training_order.encode(encoder, text), [])) == text


def test_shard_files_are_read_on_from_any_slot(spark, docs, scratch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    training_order.write_shards(docs, ranks, scratch, length=64, sequences=50)
    rows = training_order.read_from(spark, scratch).collect()
    files = sorted(name for name in os.listdir(scratch) if name.endswith(".bin"))
    assert [r.slot for r in rows] == list(range(len(rows))) and len(files) == -(-len(rows) // 50) > 3
    assert b"".join(open(os.path.join(scratch, name), "rb").read() for name in files) == b"".join(r.tokens for r in rows)
    for r in rows[::37]:
        with open(os.path.join(scratch, training_order.shard_file(r.shard)), "rb") as file:
            file.seek(r.shard_offset)
            assert file.read(128) == r.tokens
    assert training_order.read_from(spark, scratch, 117).collect() == rows[117:]
    training_order.write_shards(docs.limit(0), ranks, scratch + "/none")
    assert training_order.read_from(spark, "file:" + scratch + "/none").count() == 0


def test_mix_meets_every_margin():
    keys = [(a, b) for a in "xyz" for b in "pq"]
    tokens = np.array([900.0, 50, 30, 200, 10, 400])
    share = mixing.keep_shares(keys, tokens, [{"x": 1, "y": 1, "z": 2}, {"p": 3, "q": 2}])
    kept = tokens * share / (tokens * share).sum()
    assert share.max() == 1 and np.allclose([kept[:2].sum(), kept[2:4].sum(), kept[::2].sum()], [0.25, 0.25, 0.6])


def test_scarce_cells_are_kept_whole_and_leave_the_others():
    keys = [(f"s{i}", lang) for i in range(20) for lang in ("en", "de")]
    tokens = np.array([4e6, 1e6] * 20)
    for more, n in (([], []), ([("new", "en")], [100.0])):
        all_tokens = np.append(tokens, n)
        share = mixing.keep_shares(keys + more, all_tokens, [0.8, 0.9], 0.6)
        assert np.isclose((share * all_tokens).sum(), 0.6 * all_tokens.sum()) and share.max() <= 1 and np.allclose(share[40:], 1)
        assert share[1] > share[0] > 0.55


@pytest.mark.parametrize("budget", [0.5, None])
def test_every_value_has_its_own_target(monkeypatch, spark, budget):
    rows = [(i, f"s{i % 90}", "en" if i % 7 else "de", 100 if i % 90 < 80 else 10) for i in range(18000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long").coalesce(1)
    rates = []
    for held in (100_000, 0):
        monkeypatch.setattr(mixing, "HELD_CELLS", held)
        got = mixing.sample_mix(docs, {"source": {"s85": 0.5, "s1": 1.0, "s2": 2.0}, "lang": 0.9}, tokens=F.col("n"), budget=budget).collect()
        rates.append({(r.source, r.lang): r.keep_probability for r in got})
    both = rates[0].keys() & rates[1].keys()
    assert len(both) > 80 and np.allclose([rates[0][k] for k in both], [rates[1][k] for k in both], atol=1e-4)
    assert max(rates[0].values()) > 0.999 and (budget is None or rates[0]["s85", "en"] > 0.999)
    assert 1.9 < rates[0]["s2", "en"] / rates[0]["s1", "en"] < 2.1


def test_a_late_table_decides_the_form(spark):
    texts = spark.createDataFrame([("word " * 900 + "a | b",), ("word " * 900,), (None,)], "text string")
    assert [r[0] for r in texts.select(text_form(F.col("text"))).collect()] == ["table", "article", "note"]


def test_sample_keeps_columns_and_odd_rows(docs):
    got = mixing.sample_mix(docs, {"label": 0.5, "component": {"c": 1}})
    assert got.columns == [*docs.columns, "keep_probability"] and got.count() == docs.count()
    assert mixing.sample_mix(docs.limit(0), {"label": 0.5}).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block")], "host string, path string, verdict string")
    urls = ["http://B.a.ORG/xy?q", "http://xa.org/x", "https://a.org/y#z", "http://a.org", "none", None, "http://org.com/x"]
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert got == {
        0: ("b.a.org", "/xy", "a.org/x", "block"), 1: ("xa.org", "/x", "org/", "allow"), 2: ("a.org", "/y", "org/", "allow"),
        3: ("a.org", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("org.com", "/x", None, "allow"),
    }


def test_secret_ledger(spark):
    made_up = ["password = 'abcdefgh12' é", "é😀 secret: token: abcdefghij", None, "", "AKIA" + "B" * 12 + " " + "0a" * 20, "TOKEN=12345678 api_key:zzzzzzzzz", "token=1234"]
    versions = spark.createDataFrame(list(enumerate(made_up + made_up)), "id long, text string")
    rules = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]
    want = [sorted((m.start(), k, m.end(), kind) for k, (kind, p, g, least) in enumerate(rules) for m in p.finditer(t or "") if len(m[g]) >= least) for t in made_up]
    ledger = secret_ledger.scan_unseen(versions)
    got = {r.id: [tuple(s) for s in r.spans] for r in secret_ledger.findings(versions, ledger).collect()}
    assert got == dict(enumerate(want + want)) and ledger.count() == len(set(t or "" for t in made_up))
    assert secret_ledger.scan_unseen(versions, ledger).count() == 0


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).join(labels, "doc_id").where(quality.held_out(F.col("doc_id")))
    assert scored.where((F.col("score") >= 0.5) == (F.col("quality") == 1)).count() >= 0.9 * scored.count()


def test_quality_of_odd_texts(docs):
    model = quality.fit(np.empty((0, len(quality.FEATURES))), np.empty(0))
    rows = quality.with_quality(docs, model).collect()
    assert len(rows) == docs.count() and {r.score for r in rows} == {0.5}


def test_pipeline_keeps_columns_and_only_drops_rows(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    after = corpus_pipeline.run(spark, folder)
    assert after.columns == [*before.columns, "shard", "slot"]
    assert 0 < after.count() == after.join(before.select("doc_id"), "doc_id").count() < before.count()


def test_columns_may_have_any_name(docs):
    clashing = docs.withColumns({c: F.lit("mine") for c in ("_start", "_rate", "_d0", "_part", "c0", "_tokens")})
    sharded = hilbert_shards.curve_shards(clashing, ["doc_id"], "doc_id", 3)
    assert sharded.columns == [*[c for c in clashing.columns if c != "shard"], "shard", "slot"]
    for got in (sharded, mixing.sample_mix(clashing, {"label": 0.5})):
        assert got.count() == docs.count() and got.where("_start = 'mine' and _rate = 'mine' and _d0 = 'mine' and _cell = 'x' and c0 = 'mine'").count() == docs.count()
