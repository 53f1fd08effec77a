"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole. The pieces are
dealt evenly into shards of bounded size, and each shard is packed by best-fit
decreasing: the longest piece first, each into the open sequence that it fills most
tightly. A segment tree over the remaining capacities finds that sequence in logarithmic
time. A shard leaves at most a few sequences partly filled, so shards cost next to nothing.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustra.llm.tokens import tokenizer_path, word_ids
from clustra.session import work_dir, write_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree whose nodes say whether any is below."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = self.leaves + room
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least ``length``."""
        node = self.leaves + length
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.any[node] = 0
            node >>= 1
            while node and not (self.any[2 * node] or self.any[2 * node + 1]):
                self.any[node] = 0
                node >>= 1
        return sequence, room


def best_fit(lengths: Iterable[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every length; each length is 1 to ``capacity``."""
    lengths = np.asarray(lengths, np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_ones, made = OpenSequences(capacity), 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        found = open_ones.take_tightest(length)
        if found is None:
            found, made = (made, capacity), made + 1
        sequence[at], room = found
        offset[at] = capacity - room
        if room > length:
            open_ones.add(int(sequence[at]), room - length)
    return sequence, offset


def tokenized_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer: str, folder: str | None = None
) -> DataFrame:
    """One row per piece of each document's ids (with ``end_id`` last), at most ``capacity`` long."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer_path(tokenizer, folder)), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = words.of_text(text.as_py()) + end
                for piece, begin in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[begin : begin + 4 * capacity]
                    rows.append((doc_id, piece, begin // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) if rows else [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return whole.mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame,
    capacity: int = 4096,
    end_id: int = 1,
    tokenizer: str = "word_bpe_49k.json",
    folder: str | None = None,
    shard_pieces: int = 32_768,
) -> DataFrame:
    """Every document's pieces with their place: ``sequence_id`` and ``offset``.

    The tokenizer must be one with word ends that drops case and white space. A null or empty text is the end id alone. Each
    row of ``docs`` is packed, repeated rows and rows without a doc_id included; other
    columns are not read. An empty table gives an empty result.
    """
    pieces = write_table(
        tokenized_pieces(docs, capacity, end_id, tokenizer, folder), work_dir(docs.sparkSession, "pieces")
    )
    shards = max(1, math.ceil(pieces.count() / shard_pieces))

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(shard["length"], capacity)
        return shard.assign(sequence_id=shard["shard"] * (1 << 32) + sequence, offset=offset).drop(columns="shard")

    shard = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("long")  # even, whatever the rows hold
    return (
        pieces.withColumn("shard", shard)
        .groupBy("shard")
        .applyInPandas(place, f"{PIECES}, sequence_id long, offset long")
    )
