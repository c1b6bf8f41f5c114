"""Learnt scores on held-out texts, exact round trips of tokens, vectors and totals."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartrank.llm import language, quality, token_rollup, token_store, toxicity, vector_search

TRAINING = "doc_id % 3 <> 0"


def made_up(spark, mark):
    """Texts of random syllables; every fourth is labelled 1 and changed by ``mark``."""
    r = random.Random(1)
    word = lambda: "".join(r.choice(["ka", "lo", "mi", "ru", "ten", "sol"]) for _ in range(r.randint(1, 4)))
    rows = []
    for i in range(900):
        text = [word() for _ in range(r.randint(20, 80))]
        rows.append((i, " ".join(mark(text, r) if i % 4 == 0 else text), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (9001, None, 0), (9002, "", 0)], "doc_id long, text string, y int")
    return docs.withColumn("label", F.lit("kept")), docs.where("doc_id < 9000").select("doc_id", "y")


def test_quality_of_held_out_texts(spark):
    docs, labels = made_up(spark, lambda words, r: [w + r.choice(["&&", "%%"]) for w in words])
    scored = quality.score_quality(docs, labels, F.expr(TRAINING), "y").toPandas()
    known = scored[(scored.doc_id < 9000) & (scored.doc_id % 3 == 0)]
    assert len(scored) == 902 and scored.quality_score.between(0, 1).all() and (scored.label == "kept").all()
    assert ((known.quality_score >= 0.5) == (known.y == 1)).mean() > 0.97


def test_toxicity_of_held_out_texts(spark):
    insults = ["Scoundrel", "sc0undrel", "wrétched", "wretched"]  # made up for the test

    def insult(words, r):
        return words[:5] + [r.choice(insults)] + words[5:] + [r.choice(insults)]

    docs, labels = made_up(spark, insult)
    scored = toxicity.score_toxicity(docs, labels, F.expr(TRAINING), "y").toPandas()
    known = scored[(scored.doc_id < 9000) & (scored.doc_id % 3 == 0)]
    assert len(scored) == 902 and scored.toxicity.between(0, 1).all()
    assert ((known.toxicity >= 0.5) == (known.y == 1)).mean() > 0.97


def test_exception_phrases_cancel_terms():
    matcher = toxicity.Matcher({"trash": 2.0}, ["trash can"])
    assert matcher.matches(toxicity.fold("a trash can")) == []
    assert len(matcher.matches(toxicity.fold("Tr4sh! trash can"))) == 1


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, y int")
    assert quality.score_quality(docs, labels, F.expr(TRAINING), "y").where("quality_score between 0 and 1").count() == 2
    assert toxicity.score_toxicity(docs, labels, F.expr(TRAINING), "y").where("toxicity between 0 and 1").count() == 2
    assert quality.score_quality(docs.limit(0), labels, F.expr(TRAINING), "y").count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    r = np.random.default_rng(1)
    for n in (0, 1, 7, 9, 1000, 4097):
        ids = r.integers(0, 1 << 32, n, dtype=np.uint64).astype("<u4")
        index, payload = token_store.pack(ids, bits, block=1000)
        assert np.array_equal(token_store.unpack(index, payload), ids)


def test_stored_tokens_equal_the_library(spark, tmp_path):
    path = token_store.default_tokenizer()
    library = Tokenizer.from_file(path)
    r = random.Random(2)
    letters = "aAbB'stS .,,..\n\t\x1d\x85\xa0éÉß́Σσİ½²中文<|endoftext|>!$%_#🙂"
    texts = [None, "", "It's THE end... <|endoftext|>!"] + ["".join(r.choices(letters, k=r.randint(1, 30))) for _ in range(500)]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    token_store.write_tokens(docs, str(tmp_path / "store"), path, [F.col("doc_id")])
    found, at = {x.doc_id: x for x in token_store.read_tokens(spark, str(tmp_path / "store")).collect()}, 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        assert (found[i * 3].start, np.frombuffer(found[i * 3].ids, "<u4").tolist()) == (at, ids)
        at += len(ids)


def test_nearest_vectors_match_brute_force(spark):
    r = np.random.default_rng(3)
    vectors = r.normal(size=(400, 24)).astype(np.float32)
    vectors[50:60] = vectors[49]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, [0.0] * 24), (940, [float("nan")] * 24), (960, [1.0]), (980, [None] * 24)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(data, F.col("vec_id") % 20 == 0, k=7).toPandas()
    exact, right = vectors.astype(float), 0
    assert found.query_id.nunique() == 20
    for query, rows in found.sort_values("rank").groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        best = [i for i in np.lexsort([np.arange(400), -scores]) if i != query][:7]
        right += len(set(best) & set(rows.vec_id))
        assert np.allclose(rows.score, scores[rows.vec_id])
    assert right >= 0.9 * 20 * 7
    assert vector_search.nearest_vectors(data.limit(0), F.lit(True)).count() == 0


def test_token_totals_follow_changes(spark, tmp_path):
    rollup = token_rollup.TokenRollup(spark, str(tmp_path))
    schema = "doc_id long, source string, lang string, version string, n_tokens long"
    first = spark.createDataFrame([(1, "a", "en", "v", 10), (2, "a", None, "v", 5), (3, "b", "en", "v", 7)], schema)
    second = spark.createDataFrame([(1, "b", "en", "v", 12), (2, "a", None, "v", None), (9, "a", "en", "v", None)], schema)
    totals = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in rollup.totals().collect()}
    assert totals() == {}
    rollup.commit(0, first)
    rollup.commit(0, first)  # a replay
    assert totals() == {("a", "en"): (1, 10), ("a", None): (1, 5), ("b", "en"): (1, 7)}
    rollup.commit(1, second)
    rollup.commit(1, second)
    assert totals() == {("b", "en"): (2, 19)}


def test_token_counts(spark):
    docs = spark.createDataFrame([(1, "hello world", "a", "en"), (2, None, None, None)], "doc_id long, text string, source string, lang string")
    found = token_rollup.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {1: 2, 2: 0}


def test_languages_of_pages(spark):
    r = random.Random(5)
    words = {"aa": ["kalo", "miru", "tensol"], "bb": ["grau", "stoff", "pfad"]}
    text = lambda x, n: " ".join(r.choices(words[x], k=n))
    sample = spark.createDataFrame([(text(x, 60), x) for x in words for _ in range(20)], "text string, lang string")
    rows = []
    for i in range(80):
        x = "aa" if i % 2 else "bb"
        declared = x if i % 10 else "aa"  # some pages declare the wrong language
        rows.append((i, f"http://www.{x}site.org/{i}", f'<html lang="{declared}"><script>kalo</script><p>{text(x, 30)}</p></html>'))
    rows += [(100, "http://www.aasite.org/x", ""), (101, None, None), (102, "no address", "<p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("lang", F.lit("clash"))
    found = {x.page_id: x for x in language.identify_languages(pages, sample).collect()}
    assert len(found) == 83 and all(found[i].lang == ("aa" if i % 2 else "bb") for i in range(80))
    assert found[100].lang == "aa" and 0 < found[101].probability <= 1
    assert language.identify_languages(pages.limit(0), sample).count() == 0


def test_labels_without_a_telling_word(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["a b", "c", "d e f", None])], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("y"))
    assert toxicity.score_toxicity(docs, labels, F.lit(True), "y").where("toxicity between 0 and 1").count() == 4


def test_languages_from_a_sample_with_empty_partitions(spark):
    sample = spark.createDataFrame([("the house and the tree", "en"), ("das Haus und der Baum", "de")], "text string, lang string")
    pages = spark.createDataFrame([(1, "http://a.example", "<p>the tree and the house</p>")], "page_id long, url string, html string")
    assert language.identify_languages(pages, sample.repartition(6)).first().lang == "en"


def test_dictionaries_see_whole_texts(spark):
    texts = {1: "early " * 700 + "&&%% " * 900, 2: "plain", 3: "é" * 4_001}
    docs = spark.createDataFrame([(i, t, i % 2) for i, t in texts.items()], "doc_id long, text string, y int")
    pieces = quality._pieces(docs, "y").collect()
    assert "".join(p.text for p in pieces) == "".join(texts.values())
    assert max(len(p.text) for p in pieces) == quality.PIECE_CHARACTERS
