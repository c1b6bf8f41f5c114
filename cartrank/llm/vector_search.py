"""Nearest vectors by inner product, from the signs of their rotated coordinates.

Vectors are turned by one random rotation and kept as the signs of their coordinates, with two
numbers each: a factor that makes the estimated inner product unbiased and the width of its error.
A task takes its queries through one block of vectors after another. Only vectors whose upper bound
reaches the k-th best score found so far are compared exactly, so each block raises the bar for the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartrank.llm.common import Stages, read

NEAREST = 20
#: Standard errors between an estimate and its bounds.
CONFIDENCE = 3.0
#: Vectors, and queries, in one block. A task compares one block of each.
BLOCK_ROWS = 8_192
QUERIES_AT_ONCE = 256
#: Vectors that a query without any score yet is compared with exactly, to set its first bar.
FIRST_ROWS = 512
#: Signs in a code at least. Short vectors are turned within a larger space: more signs, smaller errors.
MIN_BITS = 128
SEED = 7


def rotation(dimension: int, seed: int = SEED) -> np.ndarray:
    """A random rotation, as a matrix from ``dimension`` components to at least ``MIN_BITS``."""
    bits = max(dimension, MIN_BITS)
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed signs, factors, errors). The estimate of <v, q> is the factor times the sum of the
    turned query's coordinates under the signs; its standard error is the error times |q|."""
    turned = vectors @ turn.T
    size = np.linalg.norm(turned, axis=1)
    reach = np.abs(turned).sum(axis=1)  # never 0, as no vector is
    cosine = np.clip(reach / (size * np.sqrt(turned.shape[1])), 1e-9, 1)
    spread = np.sqrt(1 - cosine**2) / cosine / np.sqrt(max(turned.shape[1] - 1, 1))
    return np.packbits(turned > 0, axis=1), size**2 / reach, size * spread


def usable(vector: str, dimension: int) -> Column:
    """Vectors of the common length, finite throughout, with some component that isn't 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == dimension) & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _blocks(vectors: DataFrame, side: str, turn: np.ndarray | None) -> DataFrame:
    """One row for each block: ids, vectors and, for the searched side, codes."""

    def pack(key, frame: pd.DataFrame) -> pd.DataFrame:
        v = np.array(frame.vector.tolist(), np.float64)
        row = {side: key[0], f"{side}_ids": [frame.id.to_numpy()], f"{side}_vectors": v.tobytes()}
        if turn is not None:
            bits, factor, error = encode(v, turn)
            row |= {"bits": bits.tobytes(), "factors": factor.tobytes(), "errors": error.tobytes()}
        return pd.DataFrame(row)

    total = vectors.count()
    schema = f"{side} long, {side}_ids array<long>, {side}_vectors binary"
    schema += ", bits binary, factors binary, errors binary" if turn is not None else ""
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-total // BLOCK_ROWS))))
    return vectors.groupBy(block).applyInPandas(pack, schema)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = NEAREST
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, itself excepted:
    ``query_id``, ``rank``, ``vec_id``, ``score``. Ties go to the smaller id.

    Queries are the rows where ``is_query`` holds. Null vectors, vectors of zeros, with null or
    infinite components or of an unusual length take no part. Scores are exact.
    """
    spark, stages = vectors.sparkSession, Stages(vectors.sparkSession, "nearest")
    lengths = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count()
    common = lengths.orderBy(F.desc("count"), "n").first()
    dimension = common[0] if common else 1
    sound = vectors.where(usable(vector, dimension)).select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    turn = rotation(dimension)
    data = stages.keep(_blocks(sound.drop("asks"), "data", turn), "codes")
    queries = stages.keep(_blocks(sound.where("asks").drop("asks"), "query", None), "queries")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, best = None, None
        for frame in frames:
            for row in frame.itertuples():
                if row.query != number:
                    if best is not None:
                        yield best.rows()
                    number, best = row.query, _Best(row, turn, k)
                best.meet(row)
        if best is not None:
            yield best.rows()

    # Every block of queries meets every block of vectors, and so each row of this table is one task's work.
    numbers = queries.agg(F.collect_list("query").alias("numbers")).first()[0]
    meetings = data.withColumn("query", F.explode(F.array(*map(F.lit, numbers)).cast("array<long>"))).join(queries, "query")
    found = meetings.repartition("data", "query").sortWithinPartitions("query").mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class _Best:
    """The best ``k`` vectors that one block of queries has met so far."""

    def __init__(self, row, turn: np.ndarray, k: int):
        self.turn, self.k, self.seen = turn, k, 0
        self.ids = np.array(row.query_ids)
        self.queries = np.frombuffer(row.query_vectors).reshape(len(self.ids), -1)
        self.lengths = np.linalg.norm(self.queries, axis=1)
        self.turned = np.column_stack([self.queries @ turn.T, self.lengths]).astype(np.float32)
        self.bar = np.full(len(self.ids), -np.inf)
        self.found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))  # query's place, vector's id, score

    def meet(self, row) -> None:
        """Compares the queries with one block of vectors, in parts that grow with what they have seen."""
        ids, bits = np.array(row.data_ids), len(self.turn)
        vectors = np.frombuffer(row.data_vectors).reshape(len(ids), -1)
        factors, errors = np.frombuffer(row.factors), np.frombuffer(row.errors)
        signs = np.unpackbits(np.frombuffer(row.bits, np.uint8).reshape(len(ids), -1), axis=1, count=bits) * 2.0 - 1
        # One product with a turned query and its length gives the upper bound, with room for rounding.
        slack = CONFIDENCE * errors + 1e-5 * np.sqrt(bits) * factors
        bounds = np.column_stack([signs * factors[:, None], slack]).astype(np.float32)
        start = 0
        while start < len(ids):
            stop = min(len(ids), start + max(FIRST_ROWS, 3 * self.seen))
            self._compare(ids[start:stop], vectors[start:stop], bounds[start:stop])
            self.seen += stop - start
            start = stop

    def _compare(self, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray) -> None:
        places, near, scores = [self.found[0]], [self.found[1]], [self.found[2]]
        bar = np.nextafter(self.bar.astype(np.float32), np.float32(-np.inf))
        rounding = 1e-9 * self.lengths * np.sqrt((vectors**2).sum(axis=1).max())
        for at in range(0, len(self.ids), QUERIES_AT_ONCE):
            upper = self.turned[at : at + QUERIES_AT_ONCE] @ bounds.T
            # Bounds too large for a number of this width are no reason to leave a vector out.
            chosen = ~(upper < bar[at : at + QUERIES_AT_ONCE, None])
            for i, row in enumerate(chosen, at):
                hit = np.flatnonzero(row)
                hit = hit[~(vectors[hit] @ self.queries[i] < self.bar[i] - rounding[i])]
                # Summed row by row, so that equal vectors score alike wherever they lie.
                score = (vectors[hit] * self.queries[i]).sum(axis=1)
                good = (score >= self.bar[i]) & (ids[hit] != self.ids[i])
                places.append(np.full(good.sum(), i))
                near.append(ids[hit[good]])
                scores.append(score[good])
        place, near, score = map(np.concatenate, (places, near, scores))
        order = np.lexsort([near, -score, place])
        place, near, score = place[order], near[order], score[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        self.bar[place[rank == self.k - 1]] = score[rank == self.k - 1]
        kept = rank < self.k
        self.found = place[kept], near[kept], score[kept]

    def rows(self) -> pd.DataFrame:
        place, near, score = self.found
        return pd.DataFrame({"query_id": self.ids[place], "vec_id": near, "score": score})


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return nearest_vectors(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
