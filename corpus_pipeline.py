"""From raw documents to training tokens, stage by stage.

Each stage is ``(spark, docs, folder) -> DataFrame`` and works on all that the one before kept. Its
result is written, and the next stage reads it from there, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrank.llm.common import Stages, fold_of, read
from cartrank.llm.decontaminate import find_benchmark_passages, is_contaminated, remove_passages
from cartrank.llm.jaccard_join import near_duplicates
from cartrank.llm.mixing import mix_documents
from cartrank.llm.quality import score_quality
from cartrank.llm.token_store import default_tokenizer, describe_tokens, read_tokens, write_tokens


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely bad than good."""
    scored = score_quality(docs, read(spark, folder, "labels"), fold_of("doc_id", 3) != 1)
    return scored.where("quality_score >= 0.5").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    first = near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold too much of the benchmark, and cuts its passages from the others."""
    found = find_benchmark_passages(docs, read(spark, folder, "benchmark"))
    kept = remove_passages(found.where(~is_contaminated()))
    if "n_chars" in docs.columns:
        cut = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", cut.cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents of each source up to its share, some twice, in shuffled order."""
    return mix_documents(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token ids in the order that the mix's files have, and lists what is stored."""
    path = Stages(spark, "training-tokens").folder
    placed = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    write_tokens(placed, path, default_tokenizer(), [F.col("_file"), F.col("_row")])
    return describe_tokens(read_tokens(spark, path))


STAGES = [
    ("keep good text", keep_good),
    ("keep one near duplicate", keep_one_of_each),
    ("drop benchmark passages", drop_contaminated),
    ("mix sources", mix_sources),
    ("store tokens", store_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    stages, docs = Stages(spark, "corpus"), read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stages.keep(stage(spark, docs, folder), f"stage-{number}")
    return docs
