"""Token ids in compact files: fixed-size blocks, cut into byte or bit planes, compressed plane by plane.

A store is a folder of Parquet files whose rows are segments: runs of whole documents. A segment's
``payload`` holds its compressed planes and ``index`` tells, for every block, the number of ids and
where each plane ends, so one block can be read alone. Executors write through Spark's own commit
protocol, so a lost or repeated task leaves no partial segment, on any file system Spark can write.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartrank.llm.common import Stages, read

BLOCK_IDS = 65_536
SEGMENT_IDS = 1_048_576
END_ID = 1
#: Words whose ids a Python worker remembers; further new words are encoded each time.
REMEMBERED_WORDS = 1_000_000

_SEGMENT = """part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>,
    index array<struct<n_ids: int, ends: array<long>>>, payload binary"""
_WORD_AND_SIGNS = re.compile(r"([^\W\d_]+)([!-&(-/:;=-@\[-^`{-~]+)")
#: Separators that Python counts as white space and the tokenizer doesn't, and capitals whose
#: lower case depends on their neighbours or is longer.
_WHOLE_TEXT = re.compile("[\x1c-\x1fΣİ]")


class WordEncoder(dict):
    """Ids of whole texts under a tokenizer that lowers case and never joins words.

    Such a tokenizer encodes a text as its words one by one, so each word is encoded once and
    remembered, as little-endian 32-bit ids.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.alphabet: dict[str, str] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _spell(self, letter: str) -> str:
        """A letter in the model's own alphabet."""
        if letter not in self.alphabet:
            self.alphabet[letter] = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        return self.alphabet[letter]

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and word.islower() and unicodedata.is_normalized("NFC", word):
            ids = np.array([t.id for t in self.tokenizer.model.tokenize("".join(map(self._spell, word)))], "<u4").tobytes()
        elif parts := _WORD_AND_SIGNS.fullmatch(word):
            ids = self[parts[1]] + self[parts[2]]
        else:
            ids = self._encode(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _WHOLE_TEXT.search(text):
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.lower().split()))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return WordEncoder(Tokenizer.from_str(definition))


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The block's planes, lowest first: 4 byte planes, or 32 bit planes."""
    cells = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = np.packbits(np.unpackbits(cells, axis=1, bitorder="little").T, axis=1) if bits else cells.T
    return [p.tobytes() for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    cells = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    if len(planes) == 32:
        cells = np.packbits(np.unpackbits(cells.T, axis=1, count=n_ids).T, axis=1, bitorder="little")
    return np.ascontiguousarray(cells).view("<u4").ravel()


def pack(ids: np.ndarray, bits: bool = False, block: int = BLOCK_IDS) -> tuple[list[tuple[int, list[int]]], bytes]:
    """(index, payload) of a segment. A plane of zeros takes no bytes."""
    press, index, payload = zstd.ZstdCompressor(level=3), [], bytearray()
    for at in range(0, len(ids), block):
        part, ends = ids[at : at + block], []
        for plane in to_planes(part, bits):
            if any(plane):
                payload += press.compress(plane)
            ends.append(len(payload))
        index.append((len(part), ends))
    return index, bytes(payload)


def unpack(index: list, payload: bytes) -> np.ndarray:
    """All ids of a segment."""
    open_, out, start = zstd.ZstdDecompressor(), [], 0
    for n_ids, ends in index:
        planes, size = [], n_ids if len(ends) == 4 else -(-n_ids // 8)
        for end in ends:
            planes.append(open_.decompress(payload[start:end]) if end > start else bytes(size))
            start = end
        out.append(from_planes(planes, n_ids))
    return np.concatenate(out) if out else np.empty(0, "<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, order: list[Column], bits: bool = False) -> None:
    """Encodes every text and writes the store to ``path``, in the given order of documents.

    ``tokenizer`` is the path of a definition that lowers case and splits at white space. Every
    document ends with ``END_ID``; null and empty texts are that id alone. Documents may repeat.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(definition.value)
        part, number, end = TaskContext.get().partitionId(), 0, np.array([END_ID], "<u4").tobytes()
        held: list[tuple[int, bytes]] = []
        size = 0

        def segment() -> pd.DataFrame:
            index, payload = pack(np.frombuffer(b"".join(ids for _, ids in held), "<u4"), bits)
            lengths = [len(ids) // 4 for _, ids in held]
            row = (part, number, sum(lengths), [d for d, _ in held], lengths, index, payload)
            return pd.DataFrame([row], columns=["part", "segment", "n_ids", "doc_ids", "lengths", "index", "payload"])

        for frame in frames:
            for doc_id, text in zip(frame.doc_id, frame.text, strict=True):
                held.append((doc_id, encoder.encode(text or "") + end))
                size += len(held[-1][1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    number, size = number + 1, 0
                    held.clear()
        if held:
            yield segment()

    keys = [F.col(f"_{i}") for i in range(len(order))]
    ordered = docs.select("doc_id", "text", *[c.alias(f"_{i}") for i, c in enumerate(order)])
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    ordered.mapInPandas(encode, _SEGMENT).write.mode("overwrite").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``,
    little-endian 32-bit, with the end id."""
    stored = spark.read.parquet(path)
    sizes = stored.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each written partition
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("inside", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(parts, "part")
    starts = starts.select("part", "segment", (F.col("before") + F.col("inside")).alias("first"))

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                index = [(b["n_ids"], b["ends"]) for b in row.index_]
                ids, ends = unpack(index, row.payload), np.cumsum(row.lengths)
                begins = ends - row.lengths
                yield pd.DataFrame({
                    "doc_id": row.doc_ids, "start": row.first + begins,
                    "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends, strict=True)],
                })

    rows = stored.join(starts, ["part", "segment"]).select("first", "doc_ids", "lengths", F.col("index").alias("index_"), "payload")
    return rows.mapInPandas(decode, "doc_id long, start long, ids binary")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def stored_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents in order of doc_id and sums up what the files hold of each."""
    docs = read(spark, folder, "documents")
    path = Stages(spark, "tokens").folder
    write_tokens(docs, path, tokenizer or default_tokenizer(), [F.col("doc_id")])
    return describe_tokens(read_tokens(spark, path))


def describe_tokens(stored: DataFrame) -> DataFrame:
    """Position, length and CRC-32 of every stored document."""
    size = (F.octet_length("ids") / 4).cast("long")
    return stored.select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
