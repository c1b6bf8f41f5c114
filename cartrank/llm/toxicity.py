"""Toxicity from a weighted lexicon, matched after undoing disguises.

Texts are folded: look-alike letters, accents and digits inside words become plain letters. Lexicon
terms are beginnings of words that occur far more often in toxic than in clean labelled texts, with
the log of that ratio as their weight. One pass of an Aho-Corasick automaton finds terms and
exception phrases, which cancel the terms in them; a curve over the summed weights and the text's
length gives the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cartrank.llm.common import Stages, fit_logistic, fold_of, labelled_sample, logistic, read
from cartrank.llm.spans import SpanHasher, word_grams

#: Labelled documents of each class that lexicon and curve are learnt from, at most.
SAMPLE_PER_CLASS = 4_000
#: Lengths of the word beginnings that may become terms.
TERM_LENGTHS = range(4, 11)
#: Least log-likelihood ratio of a term, which keeps chance findings out.
EVIDENCE = 22.0
#: Clean texts that must hold a phrase before it becomes an exception.
EXCEPTION_TEXTS = 2

#: Cyrillic and Greek letters with the Latin letters they look like.
_LOOK_ALIKE = str.maketrans({
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
})
#: Digits and signs with the letters they stand for inside a word.
_STAND_IN = str.maketrans("013457@$", "oieastas")
_DISGUISED = re.compile(r"(?<=[a-z])[013457@$]+(?=[a-z])|(?<![a-z0-9@$])[013457@$](?=[a-z]{2})")
_MARKS = re.compile("[̀-ͯ]+")
_GAPS = re.compile(r"[\W\d_]+")


def fold(text: str | None) -> str:
    """Plain lower-case words, each between single spaces."""
    text = (text or "").lower()
    if not text.isascii():
        text = _MARKS.sub("", unicodedata.normalize("NFKD", text)).translate(_LOOK_ALIKE)
    text = _DISGUISED.sub(lambda m: m[0].translate(_STAND_IN), text)
    return f" {_GAPS.sub(' ', text).strip()} "


class Matcher:
    """Finds lexicon terms outside exception phrases."""

    def __init__(self, terms: dict[str, float], exceptions: list[str]):
        self.automaton = ahocorasick.Automaton()
        for phrase in exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        for term, weight in terms.items():
            self.automaton.add_word(f" {term}", (len(term) + 1, weight))
        self.automaton.make_automaton()

    def matches(self, folded: str) -> list[tuple[int, float]]:
        """(place, weight) of every term that counts."""
        if not len(self.automaton):
            return []
        found, excused = [], []
        for end, (length, weight) in self.automaton.iter(folded):
            (found if weight is not None else excused).append((end + 1 - length, weight if weight is not None else end + 1))
        if not excused:
            return found
        starts, ends = np.array(sorted(excused)).T
        reach = np.maximum.accumulate(ends)
        inside = lambda at: (k := np.searchsorted(starts, at, "right")) and reach[k - 1] > at + 1
        return [(at, weight) for at, weight in found if not inside(at)]

    def features(self, folded: str) -> list[float]:
        words = folded.count(" ") - 1
        total = sum(weight for _, weight in self.matches(folded))
        return [np.log1p(total), np.log1p(100 * total / max(words, 1)), np.log1p(max(words, 0)) / 4]


def _counts(sample: DataFrame, pieces, broadcast) -> DataFrame:
    """In how many toxic and clean texts each piece occurs."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        use, both = pieces(broadcast.value), (Counter(), Counter())
        for frame in frames:
            for text, label in zip(frame.text, frame.label, strict=True):
                both[label].update(use(fold(text)))
        names = list(both[0] | both[1])
        # A frame without rows would have columns without types.
        if names:
            yield pd.DataFrame({"piece": names, "toxic": [both[1][p] for p in names], "clean": [both[0][p] for p in names]})

    partial = sample.select("text", "label").mapInPandas(count, "piece string, toxic long, clean long")
    return partial.groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _beginnings(_):
    return lambda folded: {w[:n] for w in set(folded.split()) for n in TERM_LENGTHS if len(w) >= n}


def _phrases(terms: dict[str, float]):
    """Words that hold a term, alone and with the word before or after."""
    matcher = Matcher(terms, [])

    def use(folded: str) -> set[str]:
        out = set()
        for at, _ in matcher.matches(folded):
            after = folded[at + 1 : at + 200].split(" ", 2)
            before = folded[max(0, at - 100) : at].rpartition(" ")[2]
            out |= {after[0], " ".join(after[:2]).strip(), f"{before} {after[0]}".strip()}
        return out

    return use


def learn(sample: DataFrame) -> tuple[dict[str, float], list[str], np.ndarray]:
    """(terms, exceptions, curve) from columns ``text`` and ``label`` (1: toxic)."""
    context = sample.sparkSession.sparkContext
    sizes = dict(sample.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}, [], np.array([0.0, 0.0, 0.0, 4.0 if toxic else -4.0])
    a, b = F.col("toxic").cast("double"), F.col("clean").cast("double")
    part = lambda n, size: F.when(n > 0, n * F.log(n * (toxic + clean) / ((a + b) * size))).otherwise(0.0)
    evidence = 2 * (part(a, toxic) + part(b, clean))
    found = _counts(sample, _beginnings, context.broadcast(None)).withColumn("evidence", evidence)
    found = found.where((F.col("evidence") >= EVIDENCE) & (a / toxic > 4 * b / clean))
    terms: dict[str, float] = {}
    for row in sorted(found.collect(), key=lambda r: (-r.evidence, -len(r.piece), r.piece)):
        if not any(t.startswith(row.piece) or row.piece.startswith(t) for t in terms):
            terms[row.piece] = float(np.log((row.toxic + 0.5) / (toxic + 1)) - np.log((row.clean + 0.5) / (clean + 1)))
    excused = _counts(sample, _phrases, context.broadcast(terms)).where(
        (F.col("clean") >= EXCEPTION_TEXTS) & (b / clean > a / toxic)
    )
    exceptions = sorted(r.piece for r in excused.collect())
    known = context.broadcast((terms, exceptions))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(*known.value)
        for frame in frames:
            yield pd.DataFrame({"y": frame.label, "x": [matcher.features(fold(t)) for t in frame.text]})

    measured = sample.select("text", "label").mapInPandas(measure, "y int, x array<double>").toPandas()
    return terms, exceptions, fit_logistic(np.array(measured.x.tolist()), measured.y.to_numpy(float))


def _one_of_each(sample: DataFrame) -> DataFrame:
    """Drops most near copies, which would make their chance words look telling."""

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = SpanHasher()
        for frame in frames:
            low = [int(g[0].view(np.int64)) if len(g := word_grams(t, 5, hasher)) else 0 for t in frame.text]
            yield frame.assign(sketch=low)

    schema = "doc_id long, text string, label int, sketch long"
    return sample.mapInPandas(sketch, schema).dropDuplicates(["sketch", "label"]).drop("sketch")


def score_toxicity(
    docs: DataFrame, labels: DataFrame, training: Column, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) added.

    ``training`` tells which label rows may be learnt from. Null and empty texts hold no term and get
    the curve's value for that. A column of ``docs`` named ``toxicity`` is replaced.
    """
    spark = docs.sparkSession
    sample = labelled_sample(docs, labels, label, training, per_class).select("doc_id", "text", F.col(label).cast("int").alias("label"))
    model = spark.sparkContext.broadcast(learn(Stages(spark, "toxicity").keep(_one_of_each(sample), "sample")))
    kept = docs.drop("toxicity")

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, exceptions, curve = model.value
        matcher = Matcher(terms, exceptions)
        for frame in frames:
            x = np.array([matcher.features(fold(t)) for t in frame.text]).reshape(-1, 3)
            yield frame.assign(toxicity=logistic(x @ curve[:-1] + curve[-1]))

    return kept.mapInPandas(score, StructType([*kept.schema, StructField("toxicity", DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    held_out = fold_of("doc_id", 5) == 0
    scored = score_toxicity(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
