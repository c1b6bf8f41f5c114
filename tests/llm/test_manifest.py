"""Merkle proofs against trees that keep every node."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cartrank.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def whole_tree(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root and, for every leaf, all siblings on its way."""
    siblings, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % fanout
            siblings[leaf] += "".join(nodes[first:i] + nodes[i + 1 : first + fanout])
            at[leaf] = i // fanout
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], siblings


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


# One source holds most rows; others hold one row, no name, or an empty one.
ROWS = [(i, "hot" if i % 5 else "é", f"text\n{i}") for i in range(60)] + [
    (100, None, None), (101, "", ""), (102, "one", "x" * 50_000), (103, "one", "same"), (104, "one", "same"), (90, None, "n"),
]


@pytest.mark.parametrize("fanout,every", [(3, 1), (3, 2), (2, 3), (3, 5)])
def test_proofs_match_whole_trees(spark, fanout, every):
    docs = spark.createDataFrame(ROWS, "doc_id long, source string, text string").withColumn("grp", F.lit(1)).repartition(4)
    built = manifest.build_manifest(docs, COLUMNS, fanout=fanout, every=every)
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text"))).where("doc_id <> 11")
    found = {r.doc_id: r for r in manifest.verify_rows(built, changed).withColumn("siblings", manifest.siblings_digest()).collect()}
    groups = sorted({r[1] for r in ROWS}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted(r for r in ROWS if r[1] == g) if g is not None else sorted((r for r in ROWS if r[1] is None), key=lambda r: r[0]) for g in groups]
    trees = [whole_tree([leaf(r) for r in rows], fanout) for rows in members]
    root, above = whole_tree([t[0] for t in trees], fanout)
    assert len(found) == len(ROWS)
    for rows, (subroot, siblings), higher in zip(members, trees, above):
        for row, own in zip(rows, siblings):
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root) == (leaf(row), subroot, root)
            assert got.siblings == digest(own + higher)
            assert got.verified == (row[0] not in (7, 11)) and (got.folded_root is None) == (row[0] == 11)


def test_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, source string, text string"
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (1, "b", None)], schema)
    assert manifest.verify_rows(manifest.build_manifest(docs, COLUMNS), docs).where("verified").count() == 4
    empty = spark.createDataFrame([], schema)
    built = manifest.build_manifest(empty, COLUMNS)
    assert built.root is None and manifest.verify_rows(built, docs).count() == 0


def test_one_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, text string")
    row = manifest.verify_rows(manifest.build_manifest(docs, COLUMNS), docs).first()
    assert row.root == row.leaf == row.subroot == row.folded_root and row.proof == "" and row.verified
