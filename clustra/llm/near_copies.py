"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within ``max_bits`` of each other agree on at least one of ``max_bits + 1``
blocks of bits, so only fingerprints that share a block are compared. A block shared by
very many fingerprints is divided again by blocks of its remaining bits, which loses no
pair and bounds every group.

Inside a group a hierarchical index does the comparing. Fingerprints are sorted by their
rank in Gray order, which puts codes with few differing bits side by side; runs of
neighbours form nodes, runs of nodes form upper nodes. The bits that all codes of a node
share are stored with the node alone, so a search adds up differences on its way down
and drops a whole node as soon as they exceed ``max_bits``.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustra.operators.components import connected_components
from clustra.session import work_dir, write_table

# Children of an index node.
FAN_OUT = 8
# Most fingerprints that are compared as one group.
GROUP_LIMIT = 4_096
_BYTE_OFFSETS = np.arange(8, dtype=np.uint16) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash, as a signed number, of the ``shingle``-word runs of a text.

    A-Z count as lower case; words are what stands between ASCII white space. A bit is
    set when over half of the runs' hashes have it. Fewer words than a run has are one
    run; no words, or null, give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    starts = [0, *ends]
    runs = max(1, len(words) - shingle + 1)
    hashes = [digest(joined[s : e - 1], seed) for s, e in zip(starts, ends[min(shingle, len(words)) - 1 :])]
    parts = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
    seen = np.bincount(parts.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * seen.ravel() > runs, bitorder="little").view("<i8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the sequence where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over distinct codes; ``levels[0]`` are the codes, the last level the top."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        shared = np.full(len(codes), np.iinfo(np.uint64).max, np.uint64)  # bits on which a node's codes agree
        pattern = self.codes
        levels = [(pattern, shared)]
        while len(pattern) > FAN_OUT:
            first = np.arange(0, len(pattern), FAN_OUT)
            differ = pattern ^ np.repeat(pattern[first], FAN_OUT)[: len(pattern)]
            shared = np.bitwise_and.reduceat(shared & ~differ, first)
            pattern = pattern[first] & shared
            levels.append((pattern, shared))
        # Each node keeps only the shared bits that its parent has not.
        self.levels = [
            (p, s & ~np.repeat(levels[i + 1][1], FAN_OUT)[: len(s)] if i + 1 < len(levels) else s)
            for i, (p, s) in enumerate(levels)
        ]

    def near(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``queries``, position in ``codes``) of all pairs at most ``max_bits`` apart."""
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        apart = np.zeros(len(query), np.uint8)
        for level in range(len(self.levels) - 1, -1, -1):
            pattern, own = self.levels[level]
            apart = apart + np.bitwise_count((queries[query] ^ pattern[node]) & own[node])
            alive = apart <= max_bits
            query, node, apart = query[alive], node[alive], apart[alive]
            if level:
                below = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                query, apart = np.repeat(query, FAN_OUT), np.repeat(apart, FAN_OUT)
                exists = below < len(self.levels[level - 1][0])
                query, node, apart = query[exists], below[exists], apart[exists]
        return query, node


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of every pair (a, b); ``parent`` maps each member to its set's smallest."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        if (low == high).all():
            return parent
        np.minimum.at(parent, high, low)
        while (parent != parent[parent]).any():
            parent = parent[parent]


def group_links(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every code to those it can reach in the group: at most one per code."""
    index = GrayIndex(codes.view(np.uint64))
    parent = np.arange(len(codes))
    for begin in range(0, len(codes), 512):
        query, near = index.near(index.codes[begin : begin + 512], max_bits)
        parent = _unite(parent, query + begin, near)
    linked = parent != np.arange(len(codes))
    signed = index.codes.view(np.int64)
    return signed[linked], signed[parent[linked]]


def _blocks(fixed: int, parts: int) -> list[int]:
    """Divide the bits outside ``fixed`` into blocks; return ``fixed`` with each block added."""
    free = [b for b in range(64) if not fixed >> b & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [fixed | sum(1 << b for b in free[i:j]) for i, j in zip(cuts, cuts[1:])]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_links(codes: DataFrame, max_bits: int = 2, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """(a, b): links between the distinct fingerprints in column ``code``.

    Fingerprints at most ``max_bits`` apart are always connected by these links, directly
    or through others that are as near; a group of near copies gets one link per member
    and block, not one per pair.
    """
    base, parts = work_dir(codes.sparkSession, "fingerprint_groups"), max_bits + 1

    def deal(rows: DataFrame, masks: list[int]) -> DataFrame:
        """Give every row the blocks that follow its own ``mask``."""
        following = F.lit(None)
        for mask in masks:
            blocks = F.array(*[F.lit(_signed(m)) for m in _blocks(mask, parts)])
            following = F.when(F.col("mask") == _signed(mask), blocks).otherwise(following)
        return rows.select("code", F.explode(following).alias("mask")).withColumn(
            "shared", F.col("code").bitwiseAND(F.col("mask"))
        )

    masks, waiting = [0], codes.select("code", F.lit(0).cast("long").alias("mask"))
    done = None
    # At most six rounds: 2^11 codes, under any limit, can differ in the bits that are left.
    for step in range(6):
        # Divided again, a fingerprint can come to the same block by several ways.
        rows = write_table(deal(waiting, masks).distinct() if step else deal(waiting, masks), f"{base}/{step}")
        masks = sorted({m for mask in masks for m in _blocks(mask, parts)})
        large = write_table(
            rows.groupBy("mask", "shared").count().filter(F.col("count") > group_limit), f"{base}/{step}-large"
        )
        if large.isEmpty():
            done = rows if done is None else done.unionByName(rows)
            break
        kept = rows.join(large, ["mask", "shared"], "left_anti").select(*rows.columns)
        done = kept if done is None else done.unionByName(kept)
        waiting = rows.join(large, ["mask", "shared"], "left_semi")
    groups = (
        done.groupBy("mask", "shared").agg(F.collect_list("code").alias("codes")).filter(F.size("codes") > 1)
    )

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def compare(groups: pd.Series) -> pd.Series:
        found = (group_links(np.array(codes, np.int64), max_bits) for codes in groups)
        return pd.Series([[{"a": int(x), "b": int(y)} for x, y in zip(*pairs)] for pairs in found], dtype=object)

    return groups.select(F.explode(compare("codes")).alias("link")).select("link.a", "link.b").distinct()


def near_copy_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints at most
    ``max_bits`` apart, the document's own included. Null and empty texts have
    fingerprint zero and are linked like any other. Rows without a doc_id are linked as
    well; a group of only such rows has a null ``component_id``. Rows that repeat a
    doc_id each give a row. Other columns are ignored.
    """

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    base = work_dir(docs.sparkSession, "near_copies")
    coded = write_table(docs.select(F.col(doc_id).alias("doc_id"), code(text).alias("code")), f"{base}/codes")
    first = write_table(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), f"{base}/first")
    roots = connected_components(fingerprint_links(first.select("code"), max_bits), "a", "b")
    rooted = first.join(roots.withColumnRenamed("vertex", "code"), "code", "left").withColumn(
        "root", F.coalesce("root", "code")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = write_table(rooted.join(smallest, "root").select("code", "component_id"), f"{base}/components")
    return coded.join(component, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the smallest doc_id stays.

    Rows with one doc_id are one document. A row without a doc_id counts as the document
    of its text and stays only if no other row of its group has a doc_id.
    """
    # Ids made up from a text come after all others.
    named = docs.withColumn("_id", F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62)))
    groups = write_table(
        near_copy_groups(named.select("_id", "text"), shingle, max_bits, doc_id="_id"), work_dir(docs.sparkSession, "groups")
    )
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("_id")).distinct()
    kept = named.join(copies, "_id", "left_anti")
    if not groups.groupBy("doc_id").count().filter("count > 1").isEmpty():
        kept = kept.dropDuplicates(["_id"])
    return kept.select(*docs.columns)
