"""A Merkle manifest of a dataset: proofs that a row belongs to it, with few stored nodes.

Rows are the leaves of one tree for each group, and the groups' roots are the leaves of a last tree. Only
every few levels of nodes are stored. What lies between is a subtree of bounded size; a proof builds it
again from the stored nodes below, takes the siblings on the way up, and drops it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartrank.llm.common import Stages

#: Nodes that share a parent.
FANOUT = 3
#: Every so many levels are stored.
STORED_EVERY = 5
#: Stands for a node's own place among its siblings in a proof.
OWN = "*"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; a dash for null."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _hash(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def _parents(nodes: list[str], fanout: int) -> list[str]:
    return [_hash("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]


def _steps(nodes: int, fanout: int, most: int) -> int:
    """Levels from a row of nodes up to its root, or to the next stored level."""
    steps = 0
    while nodes > 1 and steps < most:
        nodes, steps = -(-nodes // fanout), steps + 1
    return steps


def _climb(nodes: list[str], steps: int, fanout: int) -> str:
    for _ in range(steps):
        nodes = _parents(nodes, fanout)
    return nodes[0]


def _paths(nodes: list[str], steps: int, fanout: int) -> list[str]:
    """For each node its siblings on every level of the subtree, levels apart by a slash."""
    paths = [""] * len(nodes)
    width = 1
    for _ in range(steps):
        for i in range(len(paths)):
            at = i // width
            first = at - at % fanout
            paths[i] += "".join(nodes[first:at]) + OWN + "".join(nodes[at + 1 : first + fanout]) + "/"
        nodes, width = _parents(nodes, fanout), width * fanout
    return paths


def fold(node: str, proof: str) -> str:
    """The root that a node and its proof lead to."""
    for level in proof.split("/")[:-1]:
        node = _hash(level.replace(OWN, node))
    return node


@dataclass
class Tree:
    """Stored levels of the trees of all groups: ``grp``, ``at`` (place from 0), ``digest`` and ``size``,
    the group's nodes on that level."""

    levels: list[DataFrame]
    fanout: int
    every: int

    def tops(self) -> DataFrame:
        """``grp`` and ``digest``, the root of each group's tree."""
        tops = [level.where(F.col("size") == 1).select("grp", "digest") for level in self.levels]
        out = tops[0]
        for top in tops[1:]:
            out = out.unionByName(top)
        return out


def number_rows(rows: DataFrame, order: list[str], stages: Stages, name: str) -> DataFrame:
    """``rows`` with ``at``, their place in ``grp`` from 0, and ``size``, the group's rows.

    Rows are sorted over many tasks. Each task numbers its own, and one small row for each task and group
    tells how many of the group came before, so a group may hold any share of all rows.
    """
    line = F.monotonically_increasing_id()
    spread = rows.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
    written = stages.keep(spread.select("*", F.shiftright(line, 33).alias("task"), line.alias("line")), name)
    held = written.groupBy("grp", "task").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy("grp")
    before = F.sum("rows").over(group.orderBy("task")) - F.col("rows")
    starts = held.select("grp", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("size"))
    return written.join(starts, ["grp", "task"]).withColumn("at", F.col("line") + F.col("shift")).drop("task", "line", "shift")


def grow(leaves: DataFrame, stages: Stages, name: str, fanout: int = FANOUT, every: int = STORED_EVERY) -> Tree:
    """The trees over ``leaves`` (``grp``, ``at``, ``digest``, ``size``)."""
    reach = fanout**every

    def climb(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tops = [_climb([n["digest"] for n in nodes], _steps(size, fanout, every), fanout) for nodes, size in zip(frame.nodes, frame["size"])]
            yield pd.DataFrame({"grp": frame.grp, "at": frame["at"], "digest": tops, "size": -(-frame["size"] // reach)})

    levels = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 1
    while most > 1:
        below = levels[-1].where(F.col("size") > 1)
        level = subtrees(below, reach).mapInPandas(climb, "grp string, at long, digest string, size long")
        levels.append(stages.keep(level, f"{name}-{len(levels)}"))
        most = -(-most // reach)
    return Tree(levels, fanout, every)


def subtrees(nodes: DataFrame, reach: int, *carried: str) -> DataFrame:
    """One row for each parent on the next stored level, with at most ``reach`` nodes in order."""
    parent = F.floor(F.col("at") / reach).cast("long")
    return nodes.groupBy("grp", parent.alias("at")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("at", "digest", *carried))).alias("nodes")
    )


def prove(tree: Tree, level: int, above: DataFrame, *carried: str) -> DataFrame:
    """``grp``, ``at``, ``digest``, ``proof`` and the carried columns of every node of a stored level.

    ``above`` holds the proofs (``grp``, ``at``, ``proof``) of the next stored level's nodes.
    """
    fanout, every = tree.fanout, tree.every
    nodes = tree.levels[level]
    fields = {f.name: f.dataType.simpleString() for f in nodes.schema.fields}

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for grp, size, subtree, higher in zip(frame.grp, frame["size"], frame.nodes, frame.proof, strict=True):
                paths = _paths([n["digest"] for n in subtree], _steps(size, fanout, every), fanout)
                out = pd.DataFrame(list(subtree))
                yield out.assign(grp=grp, proof=[path + higher for path in paths])

    schema = ", ".join(f"{c} {fields[c]}" for c in ("grp", "at", "digest", *carried)) + ", proof string"
    return subtrees(nodes, fanout**every, *carried).join(above, ["grp", "at"]).mapInPandas(extract, schema)


def prove_leaves(tree: Tree, roots: DataFrame, stages: Stages, name: str, *carried: str) -> DataFrame:
    """Proofs of all leaves, from the highest stored level down. ``roots`` has the proof of each group's
    own root (``grp``, ``proof``)."""
    tops = roots.select("grp", F.lit(0).cast("long").alias("at"), "proof")
    above = None
    for level in reversed(range(len(tree.levels))):
        # On this level, groups of one node are at their root; the others go on from the level above.
        nodes = tree.levels[level]
        single = nodes.where(F.col("size") == 1).join(tops, ["grp", "at"]).select("grp", "at", "digest", *(carried if level == 0 else ()), "proof")
        if above is None:
            found = single
        else:
            larger = Tree([nodes.where(F.col("size") > 1)], tree.fanout, tree.every)
            found = prove(larger, 0, above, *(carried if level == 0 else ())).unionByName(single)
        above = found if level == 0 else stages.keep(found.select("grp", "at", "proof"), f"{name}-{level}")
    return above


@dataclass
class Manifest:
    """A dataset's trees: one over the rows of each group, one over the groups' roots."""

    rows: Tree
    groups: Tree
    root: str | None
    columns: list[str]
    key: str
    stages: Stages


def build_manifest(
    docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source", fanout: int = FANOUT, every: int = STORED_EVERY
) -> Manifest:
    """The manifest of ``docs``: rows ascend by ``key`` within a group, groups by name, null first.

    Only ``columns`` count. Rows that share a key are ordered by their digests. An empty table has no root.
    """
    stages = Stages(docs.sparkSession, "manifest")
    # A mark before each name keeps null apart from an empty name and first in order.
    name = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = stages.keep(docs.select(name.alias("grp"), F.col(key).alias("key"), row_digest(columns).alias("digest")), "digests")
    rows = grow(stages.keep(number_rows(leaves, ["key", "digest"], stages, "sorted"), "leaves"), stages, "rows", fanout, every)
    tops = rows.tops().select(F.lit("").alias("grp"), F.col("grp").alias("name"), "digest")
    groups = grow(stages.keep(number_rows(tops, ["name"], stages, "tops"), "groups"), stages, "groups", fanout, every)
    root = groups.tops().first()
    return Manifest(rows, groups, root and root["digest"], columns, key, stages)


def verify_rows(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Every row of the manifest with its proof, and whether the same row of ``docs`` still leads to the root.

    Returns the key, ``leaf``, ``subroot``, ``root``, ``proof`` (siblings level by level, with ``*`` in the
    node's own place), ``folded_root`` and ``verified``. A row that ``docs`` lacks isn't verified; rows that share
    a key are matched in the order of their digests; rows that the manifest lacks are left out.
    """
    stages, key = manifest.stages, manifest.key
    same_key = lambda digest: F.row_number().over(Window.partitionBy("key").orderBy(digest))
    given = docs.select(F.col(key).alias("key"), row_digest(manifest.columns).alias("given"))
    leaves = manifest.rows.levels[0].withColumn("copy", same_key("digest"))
    leaves = leaves.join(given.withColumn("copy", same_key("given")), ["key", "copy"], "left").drop("copy")
    held = Tree([leaves, *manifest.rows.levels[1:]], manifest.rows.fanout, manifest.rows.every)

    nothing = docs.sparkSession.range(1).select(F.lit("").alias("grp"), F.lit("").alias("proof"))
    tops = prove_leaves(manifest.groups, nothing, stages, "group-proofs", "name")
    tops = stages.keep(tops.select(F.col("name").alias("grp"), F.col("digest").alias("subroot"), "proof"), "tops-proved")
    proved = prove_leaves(held, tops.select("grp", "proof"), stages, "row-proofs", "key", "given")

    def refold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            folded = [fold(given, proof) if given else None for given, proof in zip(frame.given, frame.proof, strict=True)]
            yield frame.drop(columns="given").assign(folded_root=folded)

    kind = docs.schema[key].dataType.simpleString()
    folded = proved.select("grp", "key", "digest", "given", "proof").mapInPandas(
        refold, f"grp string, key {kind}, digest string, proof string, folded_root string"
    )
    root = F.lit(manifest.root)
    return folded.join(tops.select("grp", "subroot"), "grp").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof", "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
    )


def siblings_digest(proof: str = "proof") -> Column:
    """SHA-256 of all siblings in a proof, in order."""
    return F.sha2(F.regexp_replace(proof, r"[*/]", "").cast("binary"), 256)
