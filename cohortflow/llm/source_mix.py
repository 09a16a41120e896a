"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the source's target size over its
actual size. Laid end to end, those expectations form a line; with one random offset per source, a document
is emitted once for each whole number that its stretch of the line crosses. Over many seeds a document is
taken as often as expected, whatever its size. Documents lie in order of size, so the words taken miss the
target by little more than the longest document of the source.

The line is a prefix sum over all documents of a source. It is computed in two levels, so that no task
orders a whole source: counts per cell (a narrow range of sizes and a slice of ids) are summed first, then
documents are ordered inside their cell only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved
from cohortflow.llm.text import words

#: No source is repeated more often than this.
MAX_REPEATS = 3
#: Weights of the sources in order of name, repeating.
WEIGHTS = (1, 2, 3)
#: Documents per slice of ids; sources get more slices as the table grows.
ROWS_PER_SLICE = 200_000


def _in_name_order(source: Column) -> list[Column]:
    return [source.isNull(), source]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Targets share the total size by weight. A source whose share exceeds ``max_repeats`` times its size
    stops there and the others share the rest by weight. That is one common level per unit of weight. Taking
    the sources as full one by one, in the order in which they fill up, raises the level of the others until
    none of them is above its limit and lowers it after that, so the highest level is the right one. Sources
    come in order of code point, null last. A source without words has target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    everything = Window.partitionBy()
    by_name = Window.orderBy(*_in_name_order(F.col("source")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    by_fill = Window.orderBy(F.col("full_at"), *_in_name_order(F.col("source")))
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    return (
        totals.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("common", F.max("level").over(everything))
        .select("source", "source_size", "n_docs", F.least("most", F.col("common") * F.col("weight")).alias("target"))
    )


def mix_sources(sized: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``id``, ``source``, ``size`` and any others.

    ``copies`` is how often the mix holds the row, 0 to ``MAX_REPEATS``. Equal rows may differ in it, as
    each takes its own place on the line. The seed alone decides the offsets, so a rerun agrees. ``sized``
    is read several times and should be a stored table.
    """
    targets = source_targets(sized.select("source", "size")).withColumnRenamed("source", "target_source")
    slices = sized.agg(F.greatest(F.lit(1), F.ceil(F.count("*") / ROWS_PER_SLICE)).alias("n")).first()["n"]
    # Sizes of one class differ by a few per cent; small sizes have a class each.
    size_class = F.when(F.col("size") < 16, F.col("size")).otherwise(F.floor(16 * F.log2(F.greatest("size", F.lit(1))))).cast("int")
    placed = sized.withColumn("cell", F.struct(
        size_class.alias("size_class"), F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice")))
    cell = ["source", "cell"]
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(*cell).agg(F.count("*").alias("n"))
        .withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .select(F.col("source").alias("cell_source"), F.col("cell").alias("in_cell"), "first", "source_size", "target")
    )
    rank = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "id"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    end = F.col("first") + F.col("rank")
    return (
        placed.withColumn("rank", rank)
        .join(starts, F.col("source").eqNullSafe(F.col("cell_source")) & F.col("cell").eqNullSafe(F.col("in_cell")))
        # Whole numbers crossed by the row's stretch of the line.
        .withColumn("copies", (F.floor(end * share + offset) - F.floor((end - 1) * share + offset)).cast("int"))
        .drop("cell", "cell_source", "in_cell", "first", "rank")
    )


def with_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``id``, ``source``, ``size`` in words (0 for a null text) and ``row``, a struct of all columns of ``docs``."""
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.size(words(F.col(text_col))).cast("long").alias("size"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mix itself: each row of ``docs``, with all columns as they were, as often as the mix holds it.

    Only ids, sources and sizes are put in order. Texts are shuffled once at most, to meet their number of copies.
    """
    numbered = with_sizes(docs, id_col, source_col, text_col).withColumn("number", F.monotonically_increasing_id())
    rows = saved(numbered, "sized-documents")
    mixed = mix_sources(rows.select("id", "source", "size", "number")).where("copies > 0").select("number", "copies")
    return rows.select("number", "row").join(mixed, "number").select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
