"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Whole copies that the target holds
for certain are taken first; for the rest, documents are ranked by their random
odds divided by their inclusion odds, and taken in that order until the
source's target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodix.llm.stored import stored

WORD = r"[^ \t-\r]+"
#: Slots into which the sampling order of one source is cut, so that running
#: sums of a source of any size are spread over many tasks.
SLOTS = 4096


def word_count(text: Column) -> Column:
    """Number of blank-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Share of letters and blanks in a text, 0 to 1; null for null and empty ones. Prose has more than tables, codes and debris."""
    return F.try_divide(F.length(F.regexp_replace(text, r"[^\p{L}\s]+", "")), F.length(text))


def targets(sizes: DataFrame, weights: list[float], share: float, most_copies: float) -> DataFrame:
    """Target words per source, from (source, size) rows.

    Sources in code point order (null last) take the ``weights`` in turn and
    divide ``share`` times all words by them. A source's target stops at
    ``most_copies`` times its words; what is over goes to the others by weight.
    The sharing level is the greatest of the levels reached by capping the
    sources one by one, scarcest first, so one pass over the source table
    settles it. That table has a row per source and is the only thing that
    meets in one task.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])[(rank % len(weights)).cast("int")]
    sources = sources.withColumn("weight", turn).withColumn("cap", most_copies * F.col("source_size"))
    scarcest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped_before = F.coalesce(F.sum("cap").over(scarcest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(scarcest.rowsBetween(0, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(Window.partitionBy())
    return (
        sources.withColumn("level", (total - capped_before) / weight_left)
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def _take(rows: DataFrame, goal: Column) -> DataFrame:
    """Add ``picked``: rows of each source in Pareto order until their words are nearest to ``goal``.

    A document's inclusion odds are its preference times a factor of its source,
    which doesn't change the order and is left out. So order values, mapped to 0..1,
    spread evenly however much of a source is drawn. They are cut into slots; running
    sums over the slots and inside each slot replace one over the whole source.
    """
    rank = F.try_divide(F.col("chance") / (1 - F.col("chance")), F.col("preference"))
    rows = rows.withColumn("order", F.coalesce(rank / (1 + rank), F.lit(1.0))).withColumn("goal", goal)
    rows = rows.withColumn("slot", F.floor(F.col("order") * SLOTS)).withColumn("no_source", F.col("source").isNull())
    rows = rows.withColumn("source", F.coalesce("source", F.lit("")))
    before = Window.partitionBy("no_source", "source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (
        rows.groupBy("no_source", "source", "slot")
        .agg(F.sum("size").alias("words"))
        .select("no_source", "source", "slot", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier"))
    )
    inside = (
        Window.partitionBy("no_source", "source", "slot")
        .orderBy("order", "id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("in_slot", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(slots, ["no_source", "source", "slot"])
        .withColumn("picked", (F.col("goal") > 0) & (F.col("earlier") + F.col("in_slot") + F.col("size") / 2 <= F.col("goal")))
        .withColumn("source", F.when(~F.col("no_source"), F.col("source")))
        .drop("no_source", "slot", "order", "goal", "earlier", "in_slot")
    )


def mix(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most_copies: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    preference: Column | None = None,
) -> DataFrame:
    """How often each document is taken so that every source meets its target.

    Returns id, source, size, source_size, target, copies and taken
    (copies x size). ``preference`` multiplies a document's inclusion odds.

    Documents longer than a hundredth of what a source still needs are drawn
    first, and the shorter ones fill what those leave open, so a long document
    does not push its source off target. Null text has no words, null sources
    form a source of their own, an empty table gives an empty result, and the
    same seed draws the same documents again.
    """
    chance = (F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sizes = stored(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
            chance.alias("chance"),
            (F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))).alias("preference"),
        ),
        "mix-sizes",
    )
    plan = stored(targets(sizes, weights, share, most_copies), "mix-targets")
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = plan.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    rows = _with_source(sizes, plan).withColumn("long", F.col("size") * 100 > F.col("rest"))

    part = F.coalesce(F.try_divide("rest", "source_size"), F.lit(0.0))
    lengths = rows.where("long").groupBy("source").agg(F.sum("size").alias("long_size"))
    long = _with_source(rows.where("long"), lengths)
    long = stored(_take(long, part * F.col("long_size")), "mix-long")
    drawn = long.groupBy("source").agg(
        F.sum("size").alias("long_size"), F.sum(F.when(F.col("picked"), F.col("size")).otherwise(0)).alias("long_taken")
    )
    short = _with_source(rows.where("not long"), drawn, "left").na.fill(0, ["long_size", "long_taken"])
    short = _take(short, F.col("rest") - F.col("long_taken"))
    copies = (F.col("whole") + F.col("picked").cast("long")).alias("copies")
    keep = ["id", "source", "size", "source_size", "target", copies]
    return long.select(keep).unionByName(short.select(keep)).withColumn("taken", F.col("copies") * F.col("size"))


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join columns of a table with a row per source; null sources match each other."""
    other = per_source.withColumnRenamed("source", "other_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("other_source")), how).drop("other_source")
