"""Passages of benchmark items inside training documents.

The words of all items go into one suffix automaton. A document's words are fed to it once, which
gives, at every word, the longest run ending there that occurs in some item. Runs of a whole window
mark their words as hit; documents with too many hit words are contaminated. From the others the hit
runs can be cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cartrank.llm.common import read, share_package

WINDOW = 13
#: A document is contaminated when one word in this many is hit.
COVERAGE = 20
#: Bytes of item text in one automaton. More items are spread over several automata, one pass each.
AUTOMATON_BYTES = 8_000_000

#: ASCII letters are lowered; other ASCII characters but digits separate words.
_FOLD = bytes(
    c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)
#: The characters of words, for regular expressions of Spark.
_IN_WORDS = r"0-9A-Za-z\x{80}-\x{10FFFF}"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class ItemAutomaton:
    """Suffix automaton over several word sequences, with the items found at each state.

    ``found[s]`` holds ``(length, items)`` for windows that end wherever state ``s`` is reached with
    at least that match length; ``up[s]`` is the nearest state on the suffix path that has any.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.found: list[dict[int, set[str]] | None] = [None] * len(self.next)
        for item, words in items:
            size = min(window, len(words))
            state = matched = 0
            for word in words:
                state, matched = self.step(state, matched, word)
                if matched >= size:
                    end = state
                    while self.length[self.link[end]] >= size:
                        end = self.link[end]
                    self.found[end] = self.found[end] or {}
                    self.found[end].setdefault(size, set()).add(item)
        self.up = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.up[state] = state if self.found[state] else self.up[self.link[state]]

    def _add(self, length: int, after: dict[bytes, int], link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the shorter runs that end in it."""
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            fits = self.length[target] == self.length[state] + 1
            self.link[new] = target if fits else self._split(state, word, target)
        return new

    def step(self, state: int, matched: int, word: bytes) -> tuple[int, int]:
        """The state and the match length after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        after = self.next[state].get(word)
        return (0, 0) if after is None else (after, matched + 1)

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Maximal hit runs ``[start, end)`` of a document's words, and the items found in it."""
        spans: list[list[int]] = []
        items: set[str] = set()
        seen: set[tuple[int, int]] = set()
        first, up, step = self.next[0], self.up, self.step
        state = matched = 0
        for at, word in enumerate(words, 1):
            if state:
                state, matched = step(state, matched, word)
            elif word in first:
                state, matched = first[word], 1
            node = up[state] if state else -1
            longest = 0
            while node > 0:
                for size, names in self.found[node].items():
                    if size <= matched:
                        longest = max(longest, size)
                        if (node, size) not in seen:
                            seen.add((node, size))
                            items |= names
                node = up[self.link[node]]
            if longest:
                start = at - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, at])
        return spans, items


def scan_texts(automaton: ItemAutomaton, texts: Iterable[str | None]) -> tuple[list[int], list[tuple[list, set]]]:
    """Number of words, and hit runs with items, of every text.

    Only one text is held as words at a time: the words of a whole batch take many times its size.
    """
    sizes, found = [], []
    for words in map(split_words, texts):
        sizes.append(len(words))
        found.append(automaton.scan(words))
    return sizes, found


def _shards(benchmark: DataFrame, limit: int) -> list[DataFrame]:
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, math.ceil(2 * size / limit))
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    return [benchmark.where(part == k) for k in range(parts)] if parts > 1 else [benchmark]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, limit: int = AUTOMATON_BYTES
) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (hit runs of words, start and end) and ``items``.

    A window is ``window`` consecutive words of an item, or a shorter item as a whole; a word is hit
    when it lies in an occurrence of a window. Null texts and items have no words. An item_id that
    occurs twice counts once. Columns of ``docs`` with the new names are replaced.

    Items are broadcast in shards of about ``limit`` bytes. With several shards each one adds a
    pass over the documents, whose results are united; one shard is the common case.
    """
    spark = docs.sparkSession
    share_package(spark)
    added = StructType([
        StructField("n_words", LongType()),
        StructField("spans", ArrayType(ArrayType(LongType()))),
        StructField("items", ArrayType(StringType())),
    ])
    out = docs.drop(*added.names)
    for number, shard in enumerate(_shards(benchmark.where("text is not null"), limit)):
        rows = shard.select(F.col("item_id").cast("string"), "text").distinct().collect()
        items = spark.sparkContext.broadcast([(r[0] or "", split_words(r[1])) for r in rows])

        def scan(frames: Iterator[pd.DataFrame], items=items, later=number > 0) -> Iterator[pd.DataFrame]:
            automaton = ItemAutomaton(items.value, window)
            for frame in frames:
                sizes, found = scan_texts(automaton, frame.text)
                if later:
                    found = [_unite(*f, *o) for f, o in zip(found, zip(frame.spans, frame["items"]), strict=True)]
                yield frame.drop(columns=added.names, errors="ignore").assign(
                    n_words=sizes, spans=[s for s, _ in found], items=[sorted(i) for _, i in found]
                )

        kept = [f for f in out.schema if f.name not in added.names]
        out = out.mapInPandas(scan, StructType([*kept, *added]))
    return out


def _unite(spans: list, items: set, more: np.ndarray, others: np.ndarray) -> tuple[list[list[int]], set[str]]:
    merged: list[list[int]] = []
    for start, end in sorted([int(a), int(b)] for a, b in [*spans, *more]):
        if merged and merged[-1][1] >= start:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged, items | set(others)


def hit_words() -> Column:
    """Number of hit words, from the spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])


def is_contaminated(coverage: int = COVERAGE) -> Column:
    return (hit_words() > 0) & (coverage * hit_words() >= F.col("n_words"))


def remove_passages(found: DataFrame, longest: int = 0, coverage: int = COVERAGE) -> DataFrame:
    """Rows of ``find_benchmark_passages`` with the spans over a limit cut from ``text``.

    A span is over the limit when it has more than ``longest`` words, or holds at least one in
    ``coverage`` of the document's words. By default no span stays. The other columns, ``spans``
    among them, still describe the text as it was.
    """

    def over(s: Column) -> Column:
        return (s[1] - s[0] > longest) | (coverage * (s[1] - s[0]) >= F.col("n_words"))

    def cut(piece: Column, at: Column) -> Column:
        inner = F.exists("spans", lambda s: (s[0] <= at) & (at + 1 < s[1]) & over(s))
        last = F.exists("spans", lambda s: (at + 1 == s[1]) & over(s))
        return F.when(inner, "").when(last, F.regexp_replace(piece, f"^[{_IN_WORDS}]+", "")).otherwise(piece)

    # Each piece is a word and what separates it from the next; what follows a span stays.
    pieces = F.regexp_extract_all("text", F.lit(f"[{_IN_WORDS}]+[^{_IN_WORDS}]*"), F.lit(0))
    rest = F.concat(F.regexp_extract("text", f"^[^{_IN_WORDS}]*", 0), F.array_join(F.transform(pieces, cut), ""))
    return found.withColumn("text", F.when(F.exists("spans", over), rest).otherwise(F.col("text")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark items."""
    found = find_benchmark_passages(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
