"""Spelling variants: words of a corpus that differ from a far more common word by one letter.

The vocabulary is searched through a bit-sliced position index: one bit set over the words for each
letter at each position. A word's letters are read one by one, and a few word-wide operations keep up
four sets at once: words without an error so far, and words with one replaced, added or missing letter,
the last two read at positions shifted by one.

One error leaves the first or the last half of a word as it is. So words meet only in groups that
share half a word, and groups of any size are cut into cells of bounded size.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartrank.llm.common import Stages

#: Letters a word has at least.
LEAST_LETTERS = 7
#: Occurrences a word has at least.
LEAST_COUNT = 2
#: A word's form occurs at least this many times as often.
MORE_COMMON = 10
#: Words of one group that a cell takes from either side.
CELL_WORDS = 2_048
#: Letters of all words in one index, at most, unless a single word has more.
INDEX_LETTERS = 1 << 13

#: Different words that a task counts before it passes them on.
HELD_WORDS = 500_000


def lower_ascii(text: str) -> str:
    """A to Z in lower case; other letters stay as they are."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters in the column ``text``, A to Z in lower case.

    Null and empty texts hold no words; other columns are ignored.
    """
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{least_letters},}}")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for frame in frames:
            for text in frame.text.dropna():
                found.update(runs.findall(lower_ascii(text)))
                if len(found) > HELD_WORDS:
                    yield pd.DataFrame({"word": found.keys(), "n": found.values()})
                    found.clear()
        if found:
            yield pd.DataFrame({"word": found.keys(), "n": found.values()})

    counted = docs.select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class PositionIndex:
    """Bit sets of the words that hold a letter at a position. Words are rows of Latin-1 letters."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        size, width = letters.shape
        known = np.unique(letters)
        known = known[known > 0]
        self.code = np.zeros(256, np.intp)
        self.code[known] = np.arange(1, len(known) + 1)
        self.sets = -(-size // 64)
        # Letter 0 stands for all that no word holds; one empty position follows the last.
        planes = np.zeros((width + 1, len(known) + 1, 64 * self.sets), bool)
        planes[:width, 1:, :size] = letters.T[:, None, :] == known[None, :, None]
        self.planes = np.packbits(planes, axis=-1, bitorder="little").view(np.uint64)
        self.lengths = lengths

    def _of_length(self, length: int) -> np.ndarray:
        flags = np.zeros(64 * self.sets, bool)
        flags[: len(self.lengths)] = self.lengths == length
        return np.packbits(flags, bitorder="little").view(np.uint64)

    def one_error(self, letters: np.ndarray, length: int, shorter: bool) -> tuple[np.ndarray, np.ndarray]:
        """(asked, found) numbers of words one error apart. All asked words have ``length`` letters;
        found ones have one letter less if ``shorter``, else as many or one more."""
        codes = self.code[letters[:, :length]]
        exact = np.full((len(letters), self.sets), ~np.uint64(0))
        replaced, added, missing = (np.zeros_like(exact) for _ in range(3))
        for i in range(length):
            here = self.planes[i][codes[:, i]]
            if not shorter:
                replaced = (replaced & here) | (exact & ~here)
                added = (added | exact) & self.planes[i + 1][codes[:, i]]
            elif i:
                missing = exact | (missing & self.planes[i - 1][codes[:, i]])
            else:
                missing = exact
            exact = exact & here
        if shorter:
            near = missing & self._of_length(length - 1)
        else:
            near = (replaced & self._of_length(length)) | ((added | exact) & self._of_length(length + 1))
        rows, sets = np.nonzero(near)
        bits = np.unpackbits(near[rows, sets].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, bit = np.nonzero(bits)
        return rows[which], 64 * sets[which] + bit


def _near_in(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs one error apart within the groups of a block. All its words have ``size`` letters or one more."""
    size = int(block["size"].iloc[0])
    words, counts, group = block.word.to_numpy(), block.n.to_numpy(), block.groupby(["part", "cell"], sort=False).ngroup().to_numpy()
    at_end = block.part.str.startswith(">").to_numpy()
    letters = np.array([w.encode("latin-1") for w in words], dtype=f"S{size + 1}").view(np.uint8).reshape(len(words), size + 1)
    lengths = block.word.str.len().to_numpy()
    stored, asked = np.flatnonzero(block.stored), np.flatnonzero(block.asked)
    step = max(1, INDEX_LETTERS // (size + 1))
    left, right = [], []
    for start in range(0, len(stored), step):
        part = stored[start : start + step]
        index = PositionIndex(letters[part], lengths[part])
        for length in (size, size + 1):
            ask = asked[lengths[asked] == length]
            # Only words whose groups reach into this part of the index have to ask it.
            ask = ask[(group[ask] >= group[part[0]]) & (group[ask] <= group[part[-1]])]
            for first in range(0, len(ask), CELL_WORDS):
                some = ask[first : first + CELL_WORDS]
                a, b = index.one_error(letters[some], length, length > size)
                left.append(some[a])
                right.append(part[b])
    a, b = (np.concatenate(x) if x else np.zeros(0, np.intp) for x in (left, right))
    same_start = (letters[a, : size // 2] == letters[b, : size // 2]).all(axis=1)
    # Words that share both halves meet twice and count where they share the first.
    keep = (group[a] == group[b]) & ~(at_end[a] & same_start)
    a, b = a[keep], b[keep]
    return pd.DataFrame({"word": words[a], "near": words[b], "near_n": counts[b]})


def _search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cuts sorted rows into blocks of whole cells with words of one size."""
    rest: pd.DataFrame | None = None
    for frame in frames:
        rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        new = (rest[["size", "part", "cell"]] != rest[["size", "part", "cell"]].shift()).any(axis=1)
        last = int(np.flatnonzero(new)[-1]) if len(rest) else 0
        if last:
            for _, block in rest[:last].groupby("size"):
                yield _near_in(block)
            rest = rest[last:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield _near_in(rest)


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n``, the latter's count, for all words one letter apart, both ways.

    ``words`` holds distinct words of at least two Latin-1 letters in ``word`` and their counts in ``n``.
    """
    length = F.length("word")
    sizes = words.select("word", "n", F.explode(F.array(length - 1, length)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    parts = F.array(
        F.concat(F.lit("<"), F.substring(F.col("word"), F.lit(1), half)), F.concat(F.lit(">"), F.right("word", half))
    )
    members = sizes.select("word", "n", "size", F.explode(parts).alias("part"))
    large = (
        members.groupBy("size", "part").agg(F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > cell_words)
        .select("size", "part", F.ceil(F.col("members") / cell_words).cast("int").alias("cuts"))
    )
    cuts = F.coalesce("cuts", F.lit(1))
    own = F.pmod(F.xxhash64("word"), cuts).cast("int")
    # In a cell, the words of one cut are stored and those of one cut are asked for.
    stored = F.transform(F.sequence(F.lit(0), cuts - 1), lambda other: F.struct(
        (own * cuts + other).alias("cell"), F.lit(True).alias("stored"), (other == own).alias("asked")))
    asked = F.transform(F.filter(F.sequence(F.lit(0), cuts - 1), lambda other: other != own), lambda other: F.struct(
        (other * cuts + own).alias("cell"), F.lit(False).alias("stored"), F.lit(True).alias("asked")))
    cells = members.join(large, ["size", "part"], "left").select(
        "word", "n", "size", "part", F.inline(F.concat(stored, asked))
    )
    dealt = cells.repartition("size", "part", "cell").sortWithinPartitions("size", "part", "cell")
    return dealt.mapInPandas(_search, "word string, near string, near_n long")


def _roots(links: DataFrame, stages: Stages, longest: int) -> DataFrame:
    """The last word that each chain of forms leads to; every round doubles the steps taken."""
    roots = links.select("word", F.col("form").alias("root"))
    for step in range(math.ceil(math.log2(max(longest, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stages.keep(
            roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"roots-{step}"
        )
    return roots


def group_spellings(docs: DataFrame, more_common: int = MORE_COMMON) -> DataFrame:
    """Every word of the texts with the word it is most likely a variant of.

    ``form`` is the most common word one letter apart, if it occurs at least ``more_common`` times as
    often (ties go to the first in code-point order), and ``form_n`` its count; ``root`` is where a chain of forms
    ends, the word itself if it has none; ``n_near`` counts all words one letter apart. Null and empty
    texts add nothing, and an empty table gives an empty result.
    """
    stages = Stages(docs.sparkSession, "spelling")
    words = stages.keep(count_words(docs), "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = F.col("best.near_n") >= more_common * F.col("n")
    judged = stages.keep(
        words.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.near_n")).alias("form_n"),
        ),
        "judged",
    )
    # Counts grow with every step of a chain, which bounds its length.
    most = judged.agg(F.max("n")).first()[0] or 1
    longest = math.ceil(math.log(most, more_common)) if most > 1 else 0
    roots = _roots(judged.where(F.col("form").isNotNull()), stages, longest)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
