"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but no more
than ``max_epochs`` times its own size. What a clamped source cannot take is
shared among the others by weight, until no source is above its limit. Sources
ordered by limit / weight are clamped in that order, so running sums over the
table of sources (one row per source) give the final water level directly.

A source's documents are then taken whole ``floor(target / size)`` times, and
once more for a seeded random part of them: documents are ordered by a hash of
``doc_id``, and a cut in that order takes as many words as are still missing,
to the nearest document. The cut is found from sums over slices of the order,
so no source is ever sorted as a whole. Sizes are numbers of words, runs of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Everything here is DataFrame or SQL functions.

Defined results: null and empty texts have size 0; a null source is a source
of its own; rows that repeat a ``doc_id`` within a source are taken or left
together; an empty table gives an empty mix. The same rows and seed give the
same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstats.llm.rows import whole_row
from playstats.llm.storage import stored

_SLICE_BITS = 12


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(seed: int) -> Column:
    """A document's place in its source's random order, a non-negative long."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)


def _slice(place: str = "place") -> Column:
    return F.shiftright(F.col(place), 63 - _SLICE_BITS)


def water_fill(sources: DataFrame, epochs: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size, weight``.

    Targets add up to ``epochs`` times all sizes, unless every source is clamped.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    levels = (
        sources.withColumn("limit", limit)
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(epochs)))
        .withColumn("clamped_before", F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("weight_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.coalesce("clamped_before", F.lit(0.0))) / F.col("weight_left"))
        .withColumn("clamped", F.col("level") * F.col("weight") >= F.col("limit"))
    )
    # The first source that stays below its limit sets the level for all that do.
    level = F.min(F.when(~F.col("clamped"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    return levels.withColumn("water", level["level"]).select(
        *sources.columns,
        F.when(F.col("clamped"), F.col("limit")).otherwise(F.col("water") * F.col("weight")).alias("target"),
    )


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, place % len(weights)))


def _taken(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), epochs: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """Every row of ``docs`` in the struct ``row``, with its size, its source's size and target, and its copies."""
    sized = docs.select("source", _place(seed).alias("place"), word_count().alias("size"))
    slices = stored(sized.groupBy("source", _slice().alias("slice")).agg(F.sum("size").alias("size")))
    sources = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    filled = water_fill(cyclic_weights(sources, weights), epochs, max_epochs)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("long")
    plan = filled.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    # The slice in which the missing words are reached, and what is missing when it begins.
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = slices.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    same_source = F.col("p.source").eqNullSafe(F.col("s.source"))
    cut_slice = stored(
        plan.alias("p")
        .join(reached.alias("s"), same_source & (F.col("before") < F.col("rest")), "left")
        .groupBy("p.source", "source_size", "target", "whole", "rest")
        .agg(F.max(F.struct("slice", "before")).alias("cut"))
        .select(
            "source", "source_size", "target", "whole",
            F.coalesce("cut.slice", F.lit(-1)).alias("slice"),
            (F.col("rest") - F.coalesce("cut.before", F.lit(0))).alias("missing"),
        )
    )
    # Only the documents of that slice are put in order.
    so_far = Window.partitionBy("d.source").orderBy("place")
    cuts = (
        sized.alias("d")
        .join(cut_slice.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (_slice() == F.col("slice")))
        .select("d.source", "place", "size", "missing", F.sum("size").over(so_far).alias("taken"))
        .where(F.col("taken") - F.col("size") / 2 <= F.col("missing"))
        .groupBy("source")
        .agg(F.max("place").alias("place"))
    )
    first_of_slice = F.shiftleft(F.col("slice").cast("long"), 63 - _SLICE_BITS)
    final = stored(
        cut_slice.alias("c")
        .join(cuts.alias("k"), F.col("c.source").eqNullSafe(F.col("k.source")), "left")
        .select(
            F.col("c.source").alias("mix_source"), F.col("source_size").alias("mix_source_size"),
            F.col("target").alias("mix_target"), "whole",
            F.when(F.col("slice") < 0, F.lit(-1)).otherwise(F.coalesce("k.place", first_of_slice - 1)).alias("last_place"),
        )
    )
    copies = F.col("whole") + F.when(F.col("place") <= F.col("last_place"), F.lit(1)).otherwise(F.lit(0))
    rows = docs.select(
        whole_row(docs), "source", _place(seed).alias("place")
    )
    return rows.join(final, F.col("source").eqNullSafe(F.col("mix_source"))).select(
        "row", word_count("row.text").alias("mix_size"), "mix_source_size", "mix_target", copies.alias("mix_copies")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies``, the times a row is taken.

    Options are those of the mix: ``weights``, ``epochs``, ``max_epochs`` and
    ``seed``. Columns of ``docs`` with these names are replaced.
    """
    added = ["mix_size", "mix_source_size", "mix_target", "mix_copies"]
    return _taken(docs.drop(*added), **options).select("row.*", *added)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    return _taken(docs, **options).select(F.inline(F.array_repeat("row", F.col("mix_copies").cast("int"))))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's target."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )
