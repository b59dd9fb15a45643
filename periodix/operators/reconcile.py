"""Reconcile overlapping sources into one value per key by fixed priority.

The winner of each key is chosen in one hash aggregation over the union of the
sources: per source, whether it has any row for the key and its highest value
(``max`` skips NULLs, so NULL comes last). The first source present then wins.
All aggregation buffers are fixed-width (numbers and flags), so Spark plans a
hash aggregation with a map-side partial step: a key, or a city, holding a
large share of the rows is reduced on the map side before the shuffle and
never sorted or gathered whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_priority(sources: list[DataFrame], keys: list[str], value: str) -> DataFrame:
    """One row per key: the first source (list order) having any row for it wins.

    The winning source's value is taken even when NULL. Within a source the
    highest value wins, NULLs last; exact repeats make no difference.
    The result carries ``source_rank``, the 1-based position of the winning source.
    """
    ranked = None
    for rank, frame in enumerate(sources, start=1):
        part = frame.select(*keys, F.col(value).alias("__v")).withColumn("__rank", F.lit(rank))
        ranked = part if ranked is None else ranked.unionByName(part)
    n = len(sources)
    aggs = []
    for r in range(1, n + 1):
        in_r = F.col("__rank") == r
        aggs.append(F.max(F.when(in_r, F.col("__v"))).alias(f"__v{r}"))
        aggs.append(F.max(F.when(in_r, F.lit(1))).alias(f"__h{r}"))
    best = ranked.groupBy(*keys).agg(*aggs)
    pick_value = None
    pick_rank = None
    for r in range(1, n + 1):
        present = F.col(f"__h{r}").isNotNull()
        pick_value = F.when(present, F.col(f"__v{r}")) if pick_value is None else pick_value.when(present, F.col(f"__v{r}"))
        pick_rank = F.when(present, F.lit(r)) if pick_rank is None else pick_rank.when(present, F.lit(r))
    return best.select(*keys, pick_value.alias(value), pick_rank.alias("source_rank"))
