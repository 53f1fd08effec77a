"""Mixing of sources to target weights by Pareto order sampling.

Each source gets a target number of words. Dividing it by the words that the source has
gives how often each document is wanted on average: the whole part is allocated to every
document for certain, the rest by a sample of fixed size. For the sample, documents are
ranked by random odds divided by their inclusion odds, and the ranking is followed until
the source's words are reached. Inclusion is unequal: odds fall with a document's length,
so that a source is not filled by a few very long documents.

Ranks come from a hash of the document, so reruns agree, and a source is cut at one rank
found from sums over ranges of ranks. No task ever holds a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clustra.operators.numbering import number_rows
from clustra.session import work_dir, write_table

WORD = r"[^\x20\x09-\x0D]+"
# Ranks are whole numbers of this many bits, looked at half by half.
HALF_BITS = 12
# A document with more than this share of its source's words is placed on its own: at most 1000 a source.
LARGE_SHARE = 1 / 1000


def document_sizes(docs: DataFrame, into: str = "_mix", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add the struct ``into``: ``size`` (words; 0 for null) and ``key``, a hash that seeds the document's draw."""
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    return docs.withColumn(into, F.struct(size.alias("size"), F.xxhash64(doc_id, text).alias("key")))


def source_targets(
    sources: DataFrame, weights: Sequence[float], total_share: float, most_times: float
) -> DataFrame:
    """Add ``target`` to (source, source_size, ...).

    Sources in code-point order, null last, weigh as ``weights`` says, over and over, and
    share ``total_share`` times all words. No target exceeds ``most_times`` its source's
    words; the excess is shared again by weight until none does.
    """
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    weighted = write_table(numbered.withColumn("weight", weight), work_dir(sources.sparkSession, "source_weights"))
    most = most_times * F.col("source_size")
    level, full_before = 0.0, -1
    while True:
        full = F.lit(level) * F.col("weight") >= most
        words, fixed, open_weight, n_full = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if n_full == full_before or not open_weight:
            break
        level, full_before = (total_share * words - (fixed or 0.0)) / open_weight, n_full
    target = F.when(full, most).otherwise(F.least(F.lit(level) * F.col("weight"), most))
    return weighted.withColumn("target", target).drop("place", "weight")


def _rank(size: Column, key: Column, plan: Column) -> Column:
    """Random odds divided by inclusion odds, mapped to a whole number that keeps the order."""
    draw = (F.shiftrightunsigned(F.xxhash64(key), 11) + 0.5) / float(1 << 53)
    shorter = F.sqrt(plan["mean_size"] / F.greatest(size, F.lit(1)))
    odds = plan["chance"] / (1 - plan["chance"]) * shorter
    ratio = draw / (1 - draw) / odds
    return F.floor(ratio / (1 + ratio) * (1 << 2 * HALF_BITS)).cast("long")


def _is_large(size: Column, plan: Column) -> Column:
    return size > LARGE_SHARE * plan["source_size"]


def _first_over(rows: DataFrame, part: Column, budget: str) -> DataFrame:
    """Per source, the first range of ranks that does not fit ``budget`` any more, and the words before it."""
    sums = rows.groupBy("source", "plan", budget, part.alias("part")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
    over = sums.withColumn("upto", upto).filter(F.col("upto") > F.col(budget))
    return over.groupBy("source").agg(F.min(F.struct("part", (F.col("upto") - F.col("words")).alias("before"))).alias("cut"))


def plan_mix(
    sized: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most_times: float = 2.0
) -> DataFrame:
    """One row per source: its target, whole copies, and which ranks are sampled.

    ``sized`` has ``source``, ``size`` and ``key`` and is read several times; pass a
    written table. Documents that are large for their source are taken one by one in rank
    order while they fit; the small ones then fill the rest to within one document.
    """
    base = work_dir(sized.sparkSession, "mix")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("filled"))
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole = F.floor(times)
    chance = times - whole
    plan = F.struct(
        "source_size", "target", whole.alias("whole"),
        F.least(chance, F.lit(1 - 1e-9)).alias("chance"),
        (F.col("source_size") / F.greatest("filled", F.lit(1))).alias("mean_size"),
        (F.col("target") - whole * F.col("source_size")).alias("budget"),
    )
    targets = source_targets(totals, weights, total_share, most_times)
    plans = write_table(targets.select("source", plan.alias("plan")), f"{base}/plans")

    to_draw = plans.filter("plan.chance > 0").withColumnRenamed("source", "_source")
    drawn = sized.filter("size > 0").join(to_draw, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    p = F.col("plan")
    ranked = drawn.withColumns({"rank": _rank(F.col("size"), F.col("key"), p), "large": _is_large(F.col("size"), p)})

    # Rows with one key are copies of a row; they are taken together.
    large = ranked.filter("large").groupBy("source", "plan", "key").agg(F.min("rank").alias("rank"), F.sum("size").alias("size"))
    in_order = F.sort_array(F.collect_list(F.struct("rank", "key", "size")))
    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.array().cast("array<bigint>").alias("keys"))
    of_source = large.groupBy("source", "plan").agg(in_order.alias("docs"), F.sum("size").alias("large_size"))
    share = F.col("plan.budget") * F.col("large_size") / F.col("plan.source_size")
    taken = F.aggregate(
        "docs",
        nothing,
        lambda sofar, doc: F.when(
            sofar["words"] + doc["size"] <= F.col("share"),
            F.struct((sofar["words"] + doc["size"]).alias("words"), F.concat(sofar["keys"], F.array(doc["key"])).alias("keys")),
        ).otherwise(sofar),
    )
    large_taken = of_source.withColumn("share", share).select(F.col("source").alias("_source"), taken.alias("taken"))
    plans = write_table(
        plans.join(large_taken, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "plan", F.coalesce("taken.keys", F.array().cast("array<bigint>")).alias("keys"),
            (F.col("plan.budget") - F.coalesce("taken.words", F.lit(0))).alias("rest"),
        ),
        f"{base}/large",
    )

    rests = plans.select(F.col("source").alias("_source"), "rest")
    small = ranked.filter("not large").join(rests, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    half = 1 << HALF_BITS
    upper = write_table(_first_over(small, F.floor(F.col("rank") / half), "rest"), f"{base}/upper")
    upper_cut = upper.select(F.col("source").alias("_source"), F.col("cut").alias("upper"))
    edge = (
        small.join(upper_cut, F.col("source").eqNullSafe(F.col("_source")) & (F.floor(F.col("rank") / half) == F.col("upper.part")))
        .withColumn("left", F.col("rest") - F.col("upper.before"))
        .drop("_source")
    )
    lower = write_table(_first_over(edge, F.col("rank") % half, "left"), f"{base}/lower")
    cuts = upper_cut.join(
        lower.select(F.col("source").alias("_of"), F.col("cut.part").alias("lower")), F.col("_source").eqNullSafe(F.col("_of"))
    ).select("_source", (F.col("upper.part") * half + F.col("lower")).alias("cut"))
    # A source without a cut has words for all its small documents.
    everything = F.when(F.col("plan.chance") > 0, 1 << 2 * HALF_BITS).otherwise(0)
    return write_table(
        plans.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "plan", "keys", F.coalesce("cut", everything).alias("cut")
        ),
        f"{base}/cuts",
    )


def apply_mix(docs: DataFrame, plan: DataFrame, into: str = "_mix", source: str = "source") -> DataFrame:
    """Add to ``into``: ``source_size``, ``target``, ``copies`` and ``taken`` (words, repeats counted)."""
    size, key, p = F.col(f"{into}.size"), F.col(f"{into}.key"), F.col("_plan.plan")
    sampled = F.when(_is_large(size, p), F.array_contains(F.col("_plan.keys"), key)).otherwise(
        _rank(size, key, p) < F.col("_plan.cut")
    )
    copies = p["whole"] + F.when((p["chance"] > 0) & (size > 0) & sampled, 1).otherwise(0)
    of_source = plan.select(F.struct("*").alias("_plan"))
    mixed = docs.join(of_source, docs[source].eqNullSafe(F.col("_plan.source")), "left")
    decided = F.struct(
        f"{into}.*", p["source_size"].alias("source_size"), p["target"].alias("target"), copies.alias("copies"),
        (copies * size).alias("taken"),
    )
    return mixed.withColumn(into, decided).drop("_plan")
