"""Removing long passages that occur more than once, anywhere in the corpus.

A passage is 400 bytes. Every 400-byte string is filed under the smallest hash of the short strings
in it, so equal strings are filed alike, and neighbouring strings mostly together: a text falls into
segments. A segment that is alone under its hash repeats nothing, unless it holds the short string
twice. Equal segments repeat as a whole. What is left, different segments under one hash and those
that may repeat themselves, is suffix-sorted: neighbours in sorted order with 400 common bytes are
repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrank.llm.common import Stages, read
from cartrank.llm.spans import SpanHasher
from cartrank.llm.suffix_sort import common_prefixes, sort_suffixes

LENGTH = 400
#: Length of the short strings whose smallest hash files a passage.
ANCHOR = 32
#: Bytes that are suffix-sorted together. Segments under one hash that exceed it are sorted in
#: several blocks, whose passages are then matched by hash.
BLOCK_BYTES = 4_000_000


def _segments(text: bytes, length: int, anchor: int, hasher: SpanHasher) -> tuple[np.ndarray, ...]:
    """(start, end, file hash, content hash) of each run of passage starts filed alike, and whether
    the short string behind the file hash occurs in it more than once."""
    data = np.frombuffer(text, np.uint8)
    sums = hasher.sums(data)
    at = np.arange(len(data) - anchor + 1)
    low = short = hasher.hashes(sums, at, at + anchor)
    width, have = length - anchor + 1, 1
    while have < width:  # smallest hash in a window, by doubling
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    cuts = np.flatnonzero(low[1:] != low[:-1]) + 1
    starts, ends = np.append(0, cuts), np.append(cuts, len(low))
    files, reach = low[starts], length - anchor
    loops = [np.count_nonzero(short[a : b + reach] == f) > 1 for a, b, f in zip(starts.tolist(), ends.tolist(), files, strict=True)]
    return starts, ends, files.view(np.int64), hasher.hashes(sums, starts, ends + length - 1).view(np.int64), np.array(loops)


def _find_segments(length: int, anchor: int):
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = SpanHasher()
        names = ("doc_id", "start", "end", "file", "content", "loops")
        for frame in frames:
            out = []
            for doc_id, text in zip(frame.doc_id, frame.text, strict=True):
                if text is not None and len(text) >= length:
                    found = _segments(bytes(text), length, anchor, hasher)
                    out.append((np.full(len(found[0]), doc_id), *found))
            if out:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return find


def _runs(flags: np.ndarray) -> list[list[int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges.reshape(-1, 2).tolist()


def _sort_blocks(length: int, block: int):
    """Suffix-sorts the segments of one task, whole files at a time, in blocks of bounded size."""

    hasher = SpanHasher()

    def sort(rows: list, split: bool) -> pd.DataFrame:
        text = b"".join(r.passage for r in rows)
        data = np.frombuffer(text, np.uint8)
        begins = np.cumsum([0] + [len(r.passage) for r in rows])
        inside = np.zeros(len(data), bool)
        for r, at in zip(rows, begins, strict=False):
            inside[at : at + len(r.passage) - length + 1] = True
        order = sort_suffixes(text, length, inside)
        sums = hasher.sums(data)
        same = common_prefixes(sums, order, length, hasher) >= length
        repeated = np.zeros(len(data), bool)
        repeated[order] = same | np.append(same[1:], False)
        out = {"file": [r.file for r in rows], "content": [r.content for r in rows]}
        out |= {name: [] for name in ("runs", "hash", "start", "repeated")}
        known = np.zeros(len(data), bool)
        known[order[same]] = True  # one of each group of equals stands for all
        for r, at in zip(rows, begins, strict=False):
            here = slice(at, at + len(r.passage) - length + 1)
            out["runs"].append(_runs(repeated[here]))
            single = np.flatnonzero(~known[here]) + at if split else np.empty(0, np.int64)
            out["hash"].append(hasher.hashes(sums, single, single + length).view(np.int64))
            out["start"].append(single - at)
            out["repeated"].append(repeated[single])
        return pd.DataFrame(out)

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            for row in frame.itertuples(index=False):
                new = not held or (row.file, row.part) != (held[-1].file, held[-1].part)
                if held and new and (size >= block or row.parts > 1 or held[-1].parts > 1):
                    yield sort(held, held[-1].parts > 1)
                    held, size = [], 0
                held.append(row)
                size += len(row.passage)
        if held:
            yield sort(held, held[-1].parts > 1)

    return blocks


def _remove(length: int):
    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, text, runs in zip(frame.doc_id, frame.text, frame.runs, strict=True):
                text = bytes(text)
                edges = np.zeros(len(text) + 1, np.int64)
                starts, ends = np.array([list(r) for r in runs], np.int64).T
                np.add.at(edges, starts, 1)
                np.add.at(edges, ends + length - 1, -1)
                hit = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~hit].tobytes()
                out.append((doc_id, _runs(hit), kept))
            yield pd.DataFrame(out, columns=["doc_id", "spans", "kept"])

    return remove


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, block: int = BLOCK_BYTES) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, removed byte ``spans`` (start, end) and the ``kept`` bytes.

    A byte goes when a ``length``-byte string over it also starts elsewhere, in the same document or
    another; all copies go. Null texts are empty. Matches never cross documents and are judged on the
    given texts. Cut characters may leave incomplete UTF-8. Only doc_id (unique) and text are read.
    """
    if not 0 < anchor < length:
        raise ValueError("the anchor must be shorter than the passage")
    stages = Stages(docs.sparkSession, "repeats")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    segments = stages.keep(
        texts.mapInPandas(_find_segments(length, anchor), "doc_id long, start long, end long, file long, content long, loops boolean"),
        "segments",
    )
    files = segments.groupBy("file").agg(
        F.count(F.lit(1)).alias("n"),
        (F.bool_or("loops") | (F.min("content") != F.max("content"))).alias("differ"),
    )
    shared = stages.keep(segments.drop("loops").join(files.where("n > 1 or differ").drop("n"), "file"), "shared")

    # One of each set of equal segments is sorted; a set of several needs no sorting for itself.
    contents = stages.keep(
        shared.groupBy("file", "content").agg(
            F.count(F.lit(1)).alias("n"), F.bool_or("differ").alias("differ"), F.min(F.struct("doc_id", "start", "end")).alias("one")
        ),
        "contents",
    )
    differ = contents.where("differ").select("file", "content", "one.*")
    sizes = differ.groupBy("file").agg(F.ceil(F.sum(F.col("end") - F.col("start") + length - 1) / block).cast("int").alias("parts"))
    cut = F.expr(f"substring(text, cast(start + 1 as int), cast(end - start + {length - 1} as int))")
    part = F.pmod("content", F.col("parts")).cast("int")
    passages = texts.join(differ, "doc_id").select("file", "content", cut.alias("passage")).join(sizes, "file")
    passages = passages.select("file", "content", "passage", "parts", part.alias("part")).repartition("file", "part")
    sorted_ = stages.keep(
        passages.sortWithinPartitions("file", "part").mapInPandas(
            _sort_blocks(length, block),
            "file long, content long, runs array<array<long>>, hash array<long>, start array<long>, repeated array<boolean>",
        ),
        "sorted",
    )
    # Passages that are new in their own block may stand in another block of the same file.
    singles = sorted_.select("file", "content", F.inline(F.arrays_zip("hash", "start", "repeated")))
    several = singles.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    across = singles.where("not repeated").join(several, "hash", "left_semi")
    across = across.select("file", "content", F.expr("array(array(start, start + 1))").alias("runs"))
    repeats = sorted_.select("file", "content", "runs").unionByName(across).where(F.size("runs") > 0)
    repeats = repeats.groupBy("file", "content").agg(F.flatten(F.collect_list("runs")).alias("runs"))

    states = contents.select("file", "content", (F.col("n") > 1).alias("whole")).join(repeats, ["file", "content"], "left")
    states = states.where("whole or runs is not null")
    moved = F.transform("runs", lambda r: F.array(r[0] + F.col("start"), r[1] + F.col("start")))
    found = shared.select("doc_id", "start", "end", "file", "content").join(states, ["file", "content"])
    found = found.select("doc_id", F.when(F.col("whole"), F.array(F.array("start", "end"))).otherwise(moved).alias("runs"))
    by_doc = stages.keep(found.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs")), "found")

    cleaned = texts.join(by_doc, "doc_id").mapInPandas(_remove(length), "doc_id long, spans array<array<long>>, kept binary")
    return texts.join(cleaned, "doc_id", "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array().cast("array<array<long>>")).alias("spans"),
        F.coalesce("kept", "text").alias("kept"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from every document, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
