"""Removal of every byte that lies in a long string found anywhere else in the corpus.

A repeated string is found by its windows of a fixed length. Equal windows are brought
together by name (see ``byte_windows``). Where all pieces of one name have the same
bytes, which a digest tells, every window of them is repeated. Otherwise one copy of each
different piece goes to a suffix sort (see ``suffix_order``), and its repeated windows
count for all pieces with those bytes. So a passage that a million documents share is
compared once. A name shared by too many different pieces, such as a common line in ever
new surroundings, has them named anew by longer grams, which reach into the surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from clustra.llm.byte_windows import cut_pieces
from clustra.llm.suffix_order import repeated_windows
from clustra.session import work_dir, write_table

# Bytes that a task cuts or sorts at once, unless one text or name has more.
CUT_BYTES = 8 << 20
SORT_BYTES = 1 << 20
# Most bytes of different pieces with one name that are sorted together.
NAME_LIMIT = 4 << 20
# Names with at least this share of the recurring pieces are dealt over as many tasks as there are salts.
HOT_SHARE = 0.001
SALTS = 64


def _record(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _name_pieces(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """(a, b, at, windows, name, content, again) of every piece of the ``data`` that (a, b) owns."""
    fields = "at long, windows long, name long, content long, again boolean"
    schema = T.StructType([*texts.select("a", "b").schema.fields, *T.StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch["data"]).to_numpy(zero_copy_only=False))
            breaks = np.flatnonzero(np.diff(sizes // CUT_BYTES)) + 1
            for first, last in zip([0, *breaks], [*breaks, len(batch)]):
                some = batch.slice(first, last - first)
                texts = some["data"].to_pylist()
                data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
                found = cut_pieces(np.frombuffer(data, np.uint8), ends, window, gram)
                digest = xxhash.xxh3_64_intdigest
                upto = found.at + found.windows + window - 1
                content = np.array([digest(data[i:j]) for i, j in zip(found.at.tolist(), upto.tolist())], np.uint64)
                owner = np.searchsorted(ends, found.at, "right")
                at = found.at - np.r_[0, ends][owner]
                owned = [some[c].take(pa.array(owner)) for c in ("a", "b")]
                yield _record(arrow, [*owned, at, found.windows, found.name, content.view(np.int64), found.again])

    return texts.select("a", "b", "data").mapInArrow(cut, schema)


def _salted_join(rows: DataFrame, groups: DataFrame, on: list[str], hot: list[int]) -> DataFrame:
    """Join rows to one group each; the rows of ``hot`` names are spread, their groups repeated."""
    is_hot, salts = F.col("name").isin(hot), F.array(*map(F.lit, range(SALTS)))
    spread = rows.withColumn("salt", F.when(is_hot, F.pmod(F.xxhash64("a", "b"), F.lit(SALTS)).cast("int")).otherwise(0))
    repeated = groups.withColumn("salt", F.explode(F.when(is_hot, salts).otherwise(F.array(F.lit(0)))))
    return spread.join(repeated, [*on, "salt"]).drop("salt")


def _by_owner(pieces: DataFrame, *columns: str) -> DataFrame:
    return pieces.groupBy("a", "b").agg(F.collect_list(F.struct(*columns)).alias("pieces"))


def _same_owner(left: DataFrame, right: DataFrame) -> Column:
    return left.a.eqNullSafe(right.a) & (left.b == right.b)


def _slices(texts: DataFrame, pieces: DataFrame, window: int) -> DataFrame:
    """(name, content, whole, data): the bytes of pieces, each cut out of its owner's text."""
    wanted = _by_owner(pieces, "name", "content", "whole", "at", "windows")
    joined = texts.join(wanted, _same_owner(texts, wanted)).select("data", F.explode("pieces").alias("p"))
    data = F.substring("data", F.col("p.at") + 1, F.col("p.windows") + window - 1)
    return joined.select("p.name", "p.content", "p.whole", data.alias("data"))


def _compare(slices: DataFrame, window: int) -> DataFrame:
    """(name, content, offset, n): stretches of windows that occur again in slices of the same name, or in the same slice."""
    schema = T.StructType.fromDDL("name long, content long, offset long, n long")
    arrow = to_arrow_schema(schema)

    def sort(slices: list[tuple]) -> pa.RecordBatch:
        data, sizes = b"".join(s[3] for s in slices), np.array([len(s[3]) for s in slices], np.int64)
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(slices)), sizes)
        marked = repeated_windows(data, np.arange(len(data)) <= (ends - window)[owner], window)
        # What other pieces have in full needs no neighbour here.
        marked |= np.repeat([s[2] for s in slices], sizes) & (np.arange(len(data)) <= (ends - window)[owner])
        at = np.flatnonzero(marked)
        breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(owner[at]) > 0)) + 1
        first = np.r_[0, breaks][: len(at)].astype(np.int64)
        n = np.diff(np.r_[first, len(at)])
        own = owner[at[first]]
        names, contents = (np.array([s[i] for s in slices], np.int64)[own] for i in (0, 1))
        return _record(arrow, [names, contents, at[first] - (ends - sizes)[own], n])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, name = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != name and size >= SORT_BYTES:
                    yield sort(waiting)
                    waiting, size = [], 0
                name, size = row[0], size + len(row[3])
                waiting.append(row)
        if waiting:
            yield sort(waiting)

    return slices.repartition("name").sortWithinPartitions("name").mapInArrow(run, schema)


def find_repeats(texts: DataFrame, window: int, gram: int, limit: int = NAME_LIMIT) -> DataFrame:
    """(a, b, at, n): stretches of ``n`` windows in the ``data`` of (a, b) that also begin elsewhere."""
    base = work_dir(texts.sparkSession, "repeated_text")
    named = _name_pieces(texts, window, gram)
    groups = named.groupBy("name").agg(
        F.count("*").alias("n"), F.min("content").alias("least"), F.max("content").alias("most"), F.max("again").alias("again")
    )
    # Grams as long as a window name windows by all their bytes.
    alike = (F.col("least") == F.col("most")) & (F.col("n") > 1) | F.lit(gram == window)
    groups = write_table(groups.filter("n > 1 or again").select("name", "n", alike.alias("alike")), f"{base}/names")
    bar = HOT_SHARE * (groups.agg(F.sum("n")).first()[0] or 0)
    hot = [r.name for r in groups.filter(F.col("n") > max(bar, 1_000)).select("name").collect()]  # at most 1 / HOT_SHARE names
    recurring = _salted_join(named.drop("again"), groups.drop("n"), ["name"], hot)
    recurring = write_table(recurring, f"{base}/recurring")

    mixed = recurring.filter("not alike")
    first = F.min(F.struct("a", "b", "at", "windows")).alias("first")
    different = mixed.groupBy("name", "content").agg(first, (F.count("*") > 1).alias("whole"))
    different = write_table(different.select("name", "content", "whole", "first.*"), f"{base}/different")
    size = F.sum(F.col("windows") + window - 1)
    large = write_table(different.groupBy("name").agg(size.alias("size")).filter(F.col("size") > limit), f"{base}/large")
    found = _compare(_slices(texts, different.join(large, "name", "left_anti"), window), window)
    if not large.isEmpty():
        crowded = write_table(_slices(texts, different.join(large, "name", "left_semi"), window), f"{base}/crowded")
        owned = crowded.withColumnsRenamed({"name": "a", "content": "b"})
        again = find_repeats(owned, window, window - (window - gram) // 2, limit).toDF("name", "content", "offset", "n")
        whole = crowded.filter("whole").select("name", "content", F.lit(0).alias("offset"), F.length("data") - window + 1)
        found = found.unionByName(again).union(whole)
    verdicts = found.groupBy("name", "content").agg(F.collect_list(F.struct("offset", "n")).alias("found"))
    partly = _salted_join(mixed.drop("alike", "windows"), verdicts, ["name", "content"], hot)
    partly = partly.select("a", "b", "at", F.explode("found").alias("f")).select("a", "b", F.col("at") + F.col("f.offset"), "f.n")
    return recurring.filter("alike").select("a", "b", "at", F.col("windows").alias("n")).union(partly)


def drop_repeated_text(
    docs: DataFrame, into: str = "repeated", window: int = 200, gram: int = 40, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Every row of ``docs`` with the bytes removed that lie in a string of ``window`` bytes which also begins elsewhere.

    Texts are taken as UTF-8; "elsewhere" is any other place in any row, the same text
    included, and copies may overlap. All are judged on the input: the first copy goes as
    well. Adds the struct column ``into``: ``n_bytes``, ``n_removed``, ``n_spans`` (stretches
    removed) and ``kept``, the bytes left, which may end or begin inside a character. A null
    or short text has nothing removed, and ``kept`` is empty for a null. Rows that repeat a text, with or without the
    same id, are copies of each other. A column already called ``into`` is replaced.
    """
    owned = docs.select(F.col(doc_id).alias("a"), F.xxhash64(text).alias("b"), F.col(text).cast("binary").alias("data"))
    spans = _by_owner(find_repeats(owned.filter(F.length("data") >= window), window, gram), "at", "n")

    @F.pandas_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def cut(texts: pd.Series, begins: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = []
        for data, at, n in zip(texts, begins, counts):
            data = data or b""
            if at is None or not len(at):
                rows.append((len(data), 0, 0, data))
                continue
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + n + window - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            begun = int(gone[0]) + np.count_nonzero(gone[1:] & ~gone[:-1])
            rows.append((len(data), int(gone.sum()), begun, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    same = docs[doc_id].eqNullSafe(spans.a) & (F.xxhash64(docs[text]) == spans.b)
    cleaned = cut(docs[text].cast("binary"), spans.pieces["at"], spans.pieces["n"])
    kept = [docs[c] for c in docs.columns if c != into]
    return docs.join(spans, same, "left").select(*kept, cleaned.alias(into))
