"""Operators on documents against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartrank.llm.components import connected_components
from cartrank.llm.common import Stages
from cartrank.llm.decontaminate import find_benchmark_passages, hit_words, remove_passages
from cartrank.llm.jaccard_join import choose_bands, near_duplicates
from cartrank.llm.mixing import hypergeometric, mix_documents, plan_mix, split_quotas
from cartrank.llm.repeated_text import remove_repeats
from cartrank.llm.spans import SpanHasher
from cartrank.llm.suffix_sort import common_prefixes, sort_suffixes

DOCS = "doc_id long, text string, source string, lang string"


def table(spark, rows):
    """Documents with columns that carry names the operators use themselves."""
    docs = spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "en") for i, t in rows], DOCS)
    return docs.withColumns({n: F.lit("kept") for n in ("place", "size", "spans", "file", "root", "shards")})


def made_up(seed=1, n=80):
    r = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(r.choices(words, k=r.randint(30, 90)))) for i in range(n)]
    for i in range(n, n + 30):  # near copies: one word changed
        text = rows[i % 9][1].split()
        text[r.randrange(len(text))] = "changed"
        rows.append((i, " ".join(text)))
    return rows + [(900, None), (901, ""), (902, "   "), (903, "one"), (904, "ONE"), (905, rows[0][1]), (906, "la " * 3000)]


def test_near_duplicates_match_brute_force(spark):
    rows = made_up()
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        k = min(5, len(w))
        sets[i] = {tuple(w[a : a + k]) for a in range(len(w) - k + 1)} if w else set()
    links, parent = dict.fromkeys(sets, 0), {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            x, y = root(a), root(b)
            parent[max(x, y)] = min(x, y)
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(table(spark, rows)).collect()}
    assert found == {i: (root(i), links[i]) for i in sets}


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    from cartrank.llm import jaccard_join

    rows = made_up(2)
    whole = {tuple(r) for r in near_duplicates(table(spark, rows)).collect()}
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 2)
    assert {tuple(r) for r in near_duplicates(table(spark, rows)).collect()} == whole


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999, 128)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 128


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(connected_components(edges, Stages(spark, "chain"), "chain").collect())
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


@pytest.mark.parametrize("limit", [8_000_000, 60])
def test_benchmark_windows_match_brute_force(spark, limit):
    r = random.Random(4)
    text = lambda n: " ".join(r.choice("abc") for _ in range(n))
    items = [(i, text(r.randint(0, 9))) for i in range(8)] + [(8, None), (1, "a,B-c a b")]
    docs = [(i, text(r.randint(0, 40))) for i in range(60)] + [(60, None), (61, ""), (62, "é É x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(table(spark, docs), benchmark, window=4, limit=limit).withColumn("hit", hit_words())
    found = {x.doc_id: (x.n_words, x.hit, set(x["items"]), x.place) for x in found.collect()}
    plain = lambda t: (t or "").lower().replace(",", " ").replace("-", " ").split()
    for i, t in docs:
        words = plain(t)
        hit, names = set(), set()
        for item, it in items:
            w = plain(it)
            k = min(4, len(w))
            for a in range(len(w) - k + 1 if k else 0):
                for b in range(len(words) - k + 1):
                    if words[b : b + k] == w[a : a + k]:
                        hit |= set(range(b, b + k))
                        names.add(str(item))
        assert found[i] == (len(words), len(hit), names, "kept")


def test_passages_over_a_limit_are_cut(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f"), (2, "x y")], "item_id long, text string")
    docs = [(1, "é1, (A b-c D!) é2 x Y. é3 " + "w " * 90), (2, "x y w"), (3, None), (4, "w, w"), (5, "a b c d e f")]
    found = find_benchmark_passages(table(spark, docs), benchmark, window=4)
    texts = lambda **limits: {r.doc_id: r.text for r in remove_passages(found, **limits).collect()}
    end = "w " * 90
    assert texts() == {1: f"é1, (!) é2 . é3 {end}", 2: " w", 3: None, 4: "w, w", 5: ""}
    assert texts(longest=3) == {1: f"é1, (!) é2 x Y. é3 {end}", 2: " w", 3: None, 4: "w, w", 5: ""}
    assert texts(longest=4, coverage=1) == {**dict(docs), 5: ""}


def test_kept_documents_lose_their_benchmark_passages(spark, tmp_path):
    item = " ".join(f"q{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    long, end = "w " * 500, " v" * 500
    docs = spark.createDataFrame([(1, long + item + end), (2, item + " w"), (3, "w")], "doc_id long, text string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()}
    assert kept == {1: (long + end, 2000), 3: ("w", 1)}


def test_suffixes_are_sorted_to_the_depth():
    r, hasher = random.Random(3), SpanHasher()
    for _ in range(500):
        text = bytes(r.choice(b"ab\x00c"[: r.randint(1, 4)]) for _ in range(r.randint(0, 60)))
        depth, wanted = r.choice([3, 8, 70]), np.array([r.random() < 0.4 for _ in text], bool)
        order = sort_suffixes(text, depth)
        keys = [text[i : i + depth] for i in order]
        assert sorted(order) == list(range(len(text))) and keys == sorted(keys)
        some = sort_suffixes(text, depth, wanted)
        assert sorted(some) == list(np.flatnonzero(wanted)) and [text[i : i + depth] for i in some] == sorted(text[i : i + depth] for i in some)
        shared = common_prefixes(hasher.sums(np.frombuffer(text, np.uint8)), order, depth, hasher)
        for a, b, n in zip(keys, keys[1:], shared[1:], strict=False):
            assert a[:n] == b[:n] and (len(a) == n or len(b) == n or a[n] != b[n])


@pytest.mark.parametrize("block", [4_000_000, 60])
def test_repeats_match_brute_force(spark, block):
    r = random.Random(5)
    docs = [(i, "".join(r.choice("ab") for _ in range(r.randint(0, 40))) if i % 5 else None) for i in range(50)]
    docs += [(100 + i, f"xyzxyzabcdefgh{i}é") for i in range(40)] + [(200, "q" * 50), (201, "rst" * 9)]
    texts, seen = {i: (t or "").encode() for i, t in docs}, {}
    for t in texts.values():
        for a in range(len(t) - 7):
            seen[t[a : a + 8]] = seen.get(t[a : a + 8], 0) + 1
    found = {x.doc_id: x for x in remove_repeats(table(spark, docs), 8, 3, block).collect()}
    assert len(found) == len(docs)
    for i, t in texts.items():
        hit = {b for a in range(len(t) - 7) if seen[t[a : a + 8]] > 1 for b in range(a, a + 8)}
        kept = bytes(c for at, c in enumerate(t) if at not in hit)
        starts = sum(1 for b in hit if b - 1 not in hit)
        got = found[i]
        assert (got.n_bytes, len(got.spans), hashlib.sha256(got.kept).digest()) == (len(t), starts, hashlib.sha256(kept).digest())
        assert sum(b - a for a, b in got.spans) == len(hit)


def test_mix_meets_its_targets(spark):
    r = random.Random(6)
    docs = table(spark, [(i, "w " * r.randint(0, 30)) for i in range(600)] + [(999, None)])
    plan = plan_mix(docs, block_words=300).toPandas().merge(docs.select("doc_id", "source").toPandas())
    assert len(plan) == 601 and plan.shards.str.len().max() <= 2
    plan["taken"] = plan["size"] * plan.shards.str.len()
    sums = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert sums.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (sums.target <= 2 * sums["size"] + 1e-6).all() and ((sums.taken - sums.target).abs() <= 31).all()
    again = plan_mix(docs, block_words=300).toPandas().set_index("doc_id").shards
    assert all(list(a) == list(again[i]) for i, a in zip(plan.doc_id, plan.shards, strict=True))
    mixed = mix_documents(docs, block_words=300)
    assert mixed.columns == docs.columns and mixed.count() == plan.shards.str.len().sum()


def test_documents_longer_than_a_block_leave_no_gap(spark):
    r = random.Random(8)
    sizes = [(source, 1200 if i == 0 else r.randint(1, 30)) for source in range(12) for i in range(200)]
    rows = [(i, "w " * n, f"s{source}", "en") for i, (source, n) in enumerate(sizes)]
    plan = plan_mix(spark.createDataFrame(rows, DOCS), weights=(1,), share=0.5, block_words=300)
    taken = F.sum(F.col("size") * F.size("shards"))
    sums = plan.groupBy("source_size", "target").agg(taken.alias("taken")).collect()
    assert len(sums) == 12 and all(0 <= x.target - x.taken <= 30 for x in sums)


def test_quotas_are_split_exactly(spark):
    quotas = spark.createDataFrame([([7, 0, 30, 3, 60],)], "quotas array<long>")
    parts = np.array([row.quotas for row in split_quotas(quotas, 3).collect()])
    assert parts.shape == (8, 5) and (parts.sum(axis=0) == [7, 0, 30, 3, 60]).all() and set(parts.sum(axis=1)) <= {12, 13}


def test_draws_follow_the_hypergeometric_distribution(spark):
    total, marked, drawn = (F.lit(x).cast("long") for x in (50, 20, 15))
    found = spark.range(20_000).select(hypergeometric(total, marked, drawn, F.rand(3)).alias("x")).toPandas().x
    assert found.mean() == pytest.approx(6, abs=0.06) and found.var() == pytest.approx(15 * 0.4 * 0.6 * 35 / 49, rel=0.06)


def test_empty_tables(spark):
    none = table(spark, [(1, "a")]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert plan_mix(none).count() == 0 and mix_documents(none).count() == 0
    assert find_benchmark_passages(none, benchmark).count() == 0
    assert find_benchmark_passages(table(spark, [(1, "a b")]), benchmark).first().n_words == 2
