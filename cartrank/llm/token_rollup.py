"""Token totals that follow a changing corpus without counting it again.

Each batch of new, revised or deleted documents is stored as signed rows: what a document counted
before with a minus, what it counts now with a plus. Their sums by source, language and tokenizer
version are stored beside them, and the totals are the sum of these small tables.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartrank.llm.common import Stages, read

#: How the byte-level vocabulary files cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "version"]
_STORED = "doc_id long, source string, lang string, version string, n_tokens long, sign int"


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``version`` (the vocabulary file's name) and ``n_tokens``.
    Null texts have none."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())
    version = Path(ranks).stem

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = (line.split() for line in vocabulary.value.splitlines())
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        encoding = tiktoken.Encoding(version, pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        for frame in frames:
            sizes = [len(encoding.encode_ordinary(t)) if t else 0 for t in frame.text]
            yield frame.drop(columns="text").assign(version=version, n_tokens=sizes)

    return docs.select("doc_id", "source", "lang", "text").mapInPandas(
        count, "doc_id long, source string, lang string, version string, n_tokens long"
    )


class TokenRollup:
    """Totals kept in one folder. Batches have rising numbers, like a stream's epochs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _stored(self, table: str, schema: str, before: int | None = None) -> DataFrame:
        try:
            rows = self.spark.read.schema(f"{schema}, batch long").parquet(f"{self.folder}/{table}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = self.spark.createDataFrame([], f"{schema}, batch long")
        return rows if before is None else rows.where(F.col("batch") < before)

    def commit(self, batch: int, changes: DataFrame) -> None:
        """Applies one batch: rows as from ``count_tokens``, with a null ``n_tokens`` for a deletion.

        A document counts once for each version; of several rows for one, the largest count is taken
        and a deletion yields. Deleting what isn't there changes nothing. A batch that is committed
        again, after a failure or a replay, replaces itself and so changes nothing either.
        """
        order = Window.partitionBy("doc_id", "version").orderBy(F.desc_nulls_last("n_tokens"), "source", "lang")
        new = changes.select("doc_id", *KEYS, "n_tokens").withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n")
        earlier = self._stored("changes", _STORED, batch).join(new.select("doc_id", "version"), ["doc_id", "version"], "left_semi")
        old = earlier.groupBy("doc_id", *KEYS, "n_tokens").agg(F.sum("sign").cast("int").alias("sign")).where("sign > 0")
        signed = new.where("n_tokens is not null").withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", -F.col("sign")))
        path = f"{self.folder}/changes/batch={batch}"
        signed.write.mode("overwrite").parquet(path)
        sums = self.spark.read.schema(_STORED).parquet(path).groupBy(*KEYS).agg(
            F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens")
        )
        sums.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/sums/batch={batch}")

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and version, where any are left."""
        sums = self._stored("sums", "source string, lang string, version string, documents long, tokens long")
        return sums.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents > 0")


def corpus_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token totals of all documents, loaded as one batch."""
    rollup = TokenRollup(spark, Stages(spark, "token-rollup").folder)
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rollup.commit(0, count_tokens(read(spark, folder, "documents"), ranks))
    return rollup.totals()
