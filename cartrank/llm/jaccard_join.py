"""Near-duplicate documents: pairs whose sets of five-word runs overlap by a Jaccard of 0.8 or more.

MinHash signatures are cut into bands; documents that agree in a whole band are candidates, and
candidates are compared on their full sets. The numbers of bands and of rows in each follow from
the recall wanted at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrank.llm.common import Stages, read
from cartrank.llm.components import connected_components
from cartrank.llm.spans import SpanHasher, mix, word_grams

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 128
#: Documents and word runs that one side of a comparison task holds; larger groups are cut into tiles.
TILE_DOCUMENTS = 512
TILE_GRAMS = 1_000_000
#: Columns of the comparison matrix that are built at a time.
MATRIX_WIDTH = 8_192


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective bands that still catch a pair at the threshold with the
    wanted probability, within the number of hashes."""
    best = None
    for rows in range(1, hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))) if similarity < 1 else 1
        if bands * rows > hashes:
            break
        best = (bands, rows)
    if best is None:
        raise ValueError(f"a recall of {recall} at {similarity} needs more than {hashes} hashes")
    return best


def _signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Per document with words: a 128-bit key of its set, the set's size and its band hashes."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    factor, shift = seeds[: bands * rows] | np.uint64(1), seeds[bands * rows :]

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = SpanHasher()
        weights = mix(np.arange(101, 101 + rows, dtype=np.uint64)) | np.uint64(1)
        for frame in frames:
            out = []
            for doc_id, text in zip(frame.doc_id, frame.text, strict=True):
                grams = word_grams(text, words, hasher)
                if not len(grams):
                    continue
                low = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
                for at in range(0, len(grams), 4096):
                    part = grams[at : at + 4096, None] * factor + shift
                    np.minimum(low, part.min(axis=0), out=low)
                band = mix((mix(low).reshape(bands, rows) * weights).sum(axis=1, dtype=np.uint64))
                keys = np.array([mix(grams).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(grams + np.uint64(7)))])
                out.append((doc_id, *keys.view(np.int64), len(grams), band.view(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "key_a", "key_b", "grams", "bands"])

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, key_a long, key_b long, grams int, bands array<long>"
    )


def _candidate_edges(classes: DataFrame) -> DataFrame:
    """Every class linked to the smallest one that shares a band with it: as many edges as members,
    not as many as pairs."""
    cells = classes.select(F.col("doc_id").alias("a"), F.posexplode("bands").alias("band", "value"))
    hubs = cells.groupBy("band", "value").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return cells.join(hubs.drop("n"), ["band", "value"]).where("a <> b").select("a", "b").distinct()


def _compare(similarity: float, words: int):
    """Compares the documents of one tile: all pairs of one chunk, or one chunk against another."""

    def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        sets = left + right
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = uses[column] > 1
        owner, column = owner[shared], column[shared]
        column = np.unique(column, return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        total = np.zeros((len(left), len(right) or len(left)), np.float64)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_WIDTH):
            here = slice(*np.searchsorted(column, [at, at + MATRIX_WIDTH]))
            cells = np.zeros((len(sets), MATRIX_WIDTH), np.float32)
            cells[owner[here], column[here] - at] = 1
            total += cells[: len(left)] @ (cells[len(left) :] if right else cells).T
        return total

    def hubs_of(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The smallest id that each document reaches over links inside the tile."""
        low = ids.copy()
        while True:
            new = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(axis=1))
            if (new == low).all():
                return low
            low = new

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        hasher = SpanHasher()
        frame = frame.sort_values(["side", "doc_id"])
        sets = [word_grams(t, words, hasher) for t in frame.text]
        ids, copies = frame.doc_id.to_numpy(), frame.copies.to_numpy()
        sizes, cut = np.array([len(s) for s in sets]), int((frame.side == 0).sum())
        linked = np.zeros((len(ids), len(ids)), bool)
        if frame.low.iloc[0] == frame.high.iloc[0]:
            common = overlaps(sets, [])
            linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-9
            np.fill_diagonal(linked, False)
        elif 0 < cut < len(ids):
            common = overlaps(sets[:cut], sets[cut:])
            linked[:cut, cut:] = common >= similarity * (sizes[:cut, None] + sizes[cut:] - common) - 1e-9
            linked |= linked.T
        return pd.DataFrame({"doc_id": ids, "links": linked @ copies, "hub": hubs_of(linked, ids)})

    return compare


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents at or above the similarity, copies included; documents
    joined by links share the ``class_id``, the smallest doc_id among them. A document without words
    (null and empty texts too) links to nothing and is its own class. Documents with equal sets are
    compared once, as one. Only ``doc_id`` (unique) and ``text`` are read.
    """
    stages = Stages(docs.sparkSession, "near-duplicates")
    signed = stages.keep(_signatures(docs, words, *choose_bands(similarity, recall)), "signatures")
    classes = stages.keep(
        signed.groupBy("key_a", "key_b").agg(
            F.min("doc_id").alias("doc_id"),
            F.count(F.lit(1)).alias("copies"),
            F.first("grams").alias("grams"),
            F.first("bands").alias("bands"),
        ),
        "classes",
    )
    groups = connected_components(_candidate_edges(classes), stages, "candidates")
    members = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    members = members.join(classes.select(F.col("doc_id").alias("node"), "copies", "grams"), "node")
    chunks = members.groupBy("root").agg(
        F.greatest(
            F.ceil(F.count(F.lit(1)) / F.lit(TILE_DOCUMENTS)), F.ceil(F.sum("grams") / F.lit(TILE_GRAMS))
        ).cast("int").alias("chunks")
    )
    # Chunk i meets chunk j in the tile (smaller, larger), so each pair of documents meets once.
    placed = (
        members.join(chunks, "root")
        .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select(
            F.col("node").alias("doc_id"), "root", "copies",
            F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
            (F.col("mine") > F.col("other")).cast("int").alias("side"),
        )
    )
    compared = stages.keep(
        docs.select("doc_id", "text").join(placed, "doc_id").groupBy("root", "low", "high").applyInPandas(
            _compare(similarity, words), "doc_id long, links long, hub long"
        ),
        "compared",
    )
    roots = connected_components(compared.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")), stages, "links")
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = (
        classes.select("key_a", "key_b", "doc_id", "copies")
        .join(links, "doc_id", "left")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "key_a", "key_b", F.coalesce("root", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    known = signed.select("doc_id", "key_a", "key_b").join(classes, ["key_a", "key_b"]).drop("key_a", "key_b")
    return docs.select("doc_id").join(known, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class and the number of near duplicates of every document."""
    return near_duplicates(read(spark, folder, "documents"))
