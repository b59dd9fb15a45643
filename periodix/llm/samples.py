"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: Column, most: dict[int, int], id_column: str = "doc_id", text_column: str = "text"
) -> dict[int, list[str]]:
    """Up to ``most[value]`` texts for every value of ``label``, the same ones on every run.

    The ids are drawn from ``labels`` alone, in the order of their hash. Only
    that sample, whose size ``most`` bounds, is broadcast, so the documents are
    scanned but not moved. Null labels, null texts and empty texts are left out.
    """
    texts: dict[int, list[str]] = {}
    for value, bound in most.items():
        drawn = labels.where(label == value).select(F.col(id_column).alias("_id")).distinct()
        drawn = drawn.orderBy(F.xxhash64("_id"), "_id").limit(bound)
        rows = docs.join(F.broadcast(drawn), F.col(id_column) == F.col("_id"), "left_semi").where(F.length(text_column) > 0)
        texts[value] = sorted(r[0] for r in rows.select(text_column).collect())
    return texts


def balanced_texts(docs: DataFrame, label: str, per_value: int, id_column: str = "doc_id", text_column: str = "text") -> list[tuple[str, str]]:
    """About ``per_value`` texts of every value of the column ``label``, as (value, text), the same on every run.

    Rows are drawn by the hash of their id, at a rate that follows from how
    many rows a value has. Null labels and null or empty texts are left out.
    """
    rows = docs.where(F.col(label).isNotNull() & (F.length(text_column) > 0))
    rates = {r[0]: min(1.0, per_value / r[1]) for r in rows.groupBy(label).count().collect()}
    if not rates:
        return []
    rate = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair])[F.col(label)]
    drawn = rows.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < rate * (1 << 20))
    return sorted((r[0], r[1]) for r in drawn.select(label, text_column).collect())
