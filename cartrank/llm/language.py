"""Language of web pages, from everything a page tells.

The visible text gives each language a likelihood. Summed up over all pages, these first guesses tell
how far declared markup languages can be trusted and which languages a host, its domain and its
address suffix carry; thin hosts lean on their domain, thin domains on their suffix. Bayes' rule puts
text, declaration and host together.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrank.llm.common import Stages, labelled_sample, read

#: Labelled documents of each language that the text model is fitted on, at most.
SAMPLE_PER_LANGUAGE = 1_000
#: Cells for three-byte strings.
CELLS = 1 << 16
#: Three-byte strings overlap and repeat, so a text counts as this share of them.
INDEPENDENT = 0.1
#: Pages that the next wider group counts for.
SMOOTHING = 5.0

_HIDDEN = re.compile(r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
_DECLARED = r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]{2,3})\b"
_OTHER = re.compile(r"[\W\d_]+")


def visible_text(page: str | None) -> str:
    return html.unescape(_HIDDEN.sub(" ", page or ""))


def _cells(text: str) -> np.ndarray:
    data = np.frombuffer(f" {_OTHER.sub(' ', text.lower())} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def fit_text_model(sample: DataFrame, label: str = "lang") -> tuple[list[str], np.ndarray]:
    """(languages, log-probability of each cell under each) from a bounded labelled sample."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables: dict[str, np.ndarray] = {}
        for frame in frames:
            for text, language in zip(frame.text, frame[label], strict=True):
                table = tables.setdefault(language, np.zeros(CELLS, np.int64))
                table += np.bincount(_cells(text), minlength=CELLS)
        if tables:
            yield pd.DataFrame({"language": list(tables), "cells": [t.tobytes() for t in tables.values()]})

    totals: dict[str, np.ndarray] = {}
    # One row of fixed size for each language and partition of the sample.
    for language, cells in sample.select("text", label).coalesce(8).mapInPandas(count, "language string, cells binary").collect():
        totals[language] = totals.get(language, 0) + np.frombuffer(cells, np.int64)
    languages = sorted(totals)
    if not languages:
        raise ValueError("no labelled text to learn languages from")
    counts = np.stack([totals[x] for x in languages], axis=1) + 0.5
    return languages, np.log(counts / counts.sum(axis=0))


def _first_guesses(pages: DataFrame, languages: list[str], weights: np.ndarray) -> DataFrame:
    model = pages.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def guess(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = []
            for page in frame.html:
                score = INDEPENDENT * model.value[_cells(visible_text(page))].sum(axis=0, dtype=np.float64)
                scores.append((score - score.max()).tolist())
            yield frame.drop(columns="html").assign(text=scores)

    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    named = pages.select(
        "page_id",
        F.lower(F.regexp_extract("html", _DECLARED, 1)).alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        "html",
    )
    named = named.na.fill("", ["declared", "host", "domain", "suffix"])
    return named.mapInPandas(
        guess, "page_id long, declared string, host string, domain string, suffix string, text array<double>"
    )


def identify_languages(pages: DataFrame, sample: DataFrame) -> DataFrame:
    """``page_id``, ``lang``, ``probability`` and the declared language and host it was judged with.

    ``sample`` holds labelled texts (``text``, ``lang``). A page's own text never counts towards the
    priors it is judged by. Null or empty pages and addresses are judged by what else there is, in the
    end by how common each language is; ties go to the first language by name.
    """
    stages = Stages(pages.sparkSession, "language")
    languages, weights = fit_text_model(sample)
    n = len(languages)
    guesses = stages.keep(_first_guesses(pages, languages, weights), "guesses")
    share = F.transform("text", lambda x: F.exp(x))
    share = F.transform(share, lambda x: x / F.aggregate(share, F.lit(0.0), lambda a, y: a + y))
    guesses = guesses.withColumn("share", share)

    def sums(*keys: str) -> DataFrame:
        """Expected number of pages in each language, per group."""
        name = keys[0] if keys else "all"
        total = F.array(*[F.sum(F.col("share")[i]) for i in range(n)]).alias(f"in_{name}")
        return guesses.groupBy(*keys).agg(total)

    def lean(name: str, wider: Column) -> Column:
        """Shares of a group without this page, filled up with those of the wider group."""
        others = F.zip_with(f"in_{name}", "share", lambda a, b: F.greatest(a - b, F.lit(0.0)))
        size = F.aggregate(others, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(others, wider, lambda a, w: (a + SMOOTHING * w) / (size + SMOOTHING))

    everywhere = sums().first()[0]
    joined = guesses
    for name in ("suffix", "domain", "host", "declared"):
        joined = joined.join(sums(name), name)
    joined = joined.withColumn("in_all", F.array(*[F.lit(float(x or 0)) for x in everywhere]))
    prior = F.array(*[F.lit(1.0 / n)] * n)
    for name in ("all", "suffix", "domain", "host"):
        joined = joined.withColumn("prior", lean(name, prior))
        prior = F.col("prior")
    # How often pages in each language declare this one; pages without a declaration tell nothing.
    trust = F.zip_with(
        F.zip_with("in_declared", "share", lambda a, b: F.greatest(a - b, F.lit(0.0))), "in_all", lambda a, t: (a + 0.5) / (t + n)
    )
    trust = F.when(F.col("declared") == "", F.array(*[F.lit(1.0)] * n)).otherwise(trust)
    evidence = F.zip_with(F.zip_with("text", "prior", lambda t, p: t + F.log(p)), trust, lambda e, d: e + F.log(d))
    joined = joined.withColumn("evidence", evidence).withColumn("best", F.array_max("evidence"))
    total = F.aggregate("evidence", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    names = F.array(*map(F.lit, languages))
    return joined.select(
        "page_id",
        F.element_at(names, F.array_position("evidence", F.col("best")).cast("int")).alias("lang"),
        (1 / total).alias("probability"),
        F.nullif("declared", F.lit("")).alias("declared"),
        F.nullif("host", F.lit("")).alias("host"),
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page; the text model learns from the documents' languages."""
    docs = read(spark, folder, "documents")
    sample = labelled_sample(docs, docs, "lang", F.lit(True), SAMPLE_PER_LANGUAGE)
    return identify_languages(read(spark, folder, "pages"), sample)
