"""Text quality from compression: a text is like the class whose dictionary shrinks it more.

Zstandard dictionaries are trained on labelled good and bad text, once on the words as they are
and once on their shape (letters, digits and signs), which recognises unseen words too. A text's
compressed sizes under both give normalised differences, and a logistic curve fitted on labelled
texts that no dictionary was built from turns these into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cartrank.llm.common import Stages, fit_logistic, fold_of, labelled_sample, logistic, read

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 4_000
#: Sampled texts are cut into pieces of this many characters, and dictionaries are built from up to
#: ``PIECES_PER_CLASS`` of them, chosen by hash from anywhere in the texts. Scoring reads whole texts.
PIECE_CHARACTERS = 4_000
PIECES_PER_CLASS = 4_000
DICTIONARY_BYTES = 65_536
LEVEL = 3

_LETTERS = bytes(range(97, 123)) + bytes(range(128, 256))
_SHAPE = bytes.maketrans(
    bytes(range(65, 91)) + _LETTERS + bytes(range(48, 58)), b"A" * 26 + b"a" * len(_LETTERS) + b"0" * 10
)


def _views(text: str) -> tuple[bytes, bytes]:
    raw = text.encode("utf-8", "replace")
    return raw, raw.translate(_SHAPE)


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; too few samples to train on serve as a dictionary of plain content."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstd.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


class Compressors:
    """The bad and good compressor of each view."""

    def __init__(self, dictionaries: list[tuple[bytes, bytes]]):
        def compressor(content: bytes) -> zstd.ZstdCompressor:
            plain = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
            if not content:
                return zstd.ZstdCompressor(level=LEVEL, **plain)
            known = zstd.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            return zstd.ZstdCompressor(level=LEVEL, dict_data=known, **plain)

        self.pairs = [(compressor(bad), compressor(good)) for bad, good in dictionaries]

    def features(self, text: str | None) -> list[float]:
        """Per view: the normalised difference of the compressed sizes, and how far the text
        shrinks at all (a text that repeats itself shrinks to almost nothing under either)."""
        out = []
        for view, (bad, good) in zip(_views(text or ""), self.pairs, strict=True):
            b, g = len(bad.compress(view)), len(good.compress(view))
            shrunk = np.log((g + 8) / (len(view) + 8))
            out += [20 * (b - g) / (b + g), shrunk, shrunk * shrunk]
        return out


def _pieces(sample: DataFrame, label: str) -> DataFrame:
    """``label`` and ``text`` of the pieces that dictionaries are built from."""
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(PIECE_CHARACTERS))
    cut = sample.select("doc_id", label, "text", F.explode(starts).alias("start"))
    order = [F.xxhash64("doc_id", "start"), F.col("doc_id"), F.col("start")]
    chosen = cut.drop("text").withColumn("n", F.row_number().over(Window.partitionBy(label).orderBy(*order)))
    chosen = chosen.where(F.col("n") <= PIECES_PER_CLASS).select("doc_id", "start")
    pieces = cut.join(chosen, ["doc_id", "start"]).select(
        "doc_id", "start", label, F.substring(F.col("text"), F.col("start"), F.lit(PIECE_CHARACTERS)).alias("text")
    )
    return pieces.orderBy("doc_id", "start").select(label, "text")


def fit(sample: DataFrame, label: str) -> tuple[list[tuple[bytes, bytes]], np.ndarray]:
    """Dictionaries from one half of a bounded labelled sample, the curve from the other half."""
    half = F.xxhash64("doc_id", F.lit(1)) % 2 == 0
    built = _pieces(sample.where(half), label).toPandas()
    by_class = [[_views(t) for t in built.text[built[label] == c]] for c in (0, 1)]
    dictionaries = [(_dictionary([v[i] for v in by_class[0]]), _dictionary([v[i] for v in by_class[1]])) for i in (0, 1)]
    context = sample.sparkSession.sparkContext.broadcast(dictionaries)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = Compressors(context.value)
        for frame in frames:
            yield pd.DataFrame({"y": frame[label], "x": [sizes.features(t) for t in frame.text]})

    measured = sample.where(~half).select("text", label).mapInPandas(measure, "y int, x array<double>").toPandas()
    if measured.y.nunique() < 2:
        only = float(measured.y.iloc[0]) if len(measured) else 0.5
        return dictionaries, np.append(np.zeros(6), 4 * (only - 0.5))
    return dictionaries, fit_logistic(np.array(measured.x.tolist()), measured.y.to_numpy(float))


def score_quality(
    docs: DataFrame, labels: DataFrame, training: Column, label: str = "quality", per_class: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher is better) added.

    ``training`` tells which label rows may be learnt from. Null and empty texts get the score the
    curve gives to an empty text; without labels of both classes every score is the same constant.
    A column of ``docs`` named ``quality_score`` is replaced.
    """
    spark = docs.sparkSession
    sample = Stages(spark, "quality").keep(labelled_sample(docs, labels, label, training, per_class), "sample")
    model = spark.sparkContext.broadcast(fit(sample, label))
    columns = [c for c in docs.columns if c != "quality_score"]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dictionaries, weights = model.value
        sizes = Compressors(dictionaries)
        for frame in frames:
            x = np.array([sizes.features(t) for t in frame.text]).reshape(-1, len(weights) - 1)
            yield frame.assign(quality_score=logistic(x @ weights[:-1] + weights[-1]))

    kept = docs.select(*columns)
    schema = StructType([*kept.schema, StructField("quality_score", DoubleType())])
    return kept.mapInPandas(score, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    held_out = fold_of("doc_id", 3) == 1
    scored = score_quality(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"), ~held_out)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
