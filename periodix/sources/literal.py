"""Small tables known when a job is planned: report dates, slots, roles.

They are written into the plan as an inline ``VALUES`` table, which Spark
turns into a local relation while analysing the query: building them starts no
Python worker on the executors and needs no round trip through pickled rows,
so a job that uses no Python function runs without any Python process on the
executors. The table is passed as one SQL statement, a single call however
many rows it holds. Only for tables whose size the caller bounds (the
calendar of one run), never for data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@lru_cache(maxsize=64)
def _fields(spark: SparkSession, schema: str) -> tuple[tuple[str, str], ...]:
    struct: StructType = spark.createDataFrame([], schema).schema
    return tuple((f.name, f.dataType.simpleString()) for f in struct.fields)


def _sql_value(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, datetime):
        return f"TIMESTAMP_NTZ '{v.isoformat(sep=' ')}'"
    if isinstance(v, date):
        return f"DATE '{v.isoformat()}'"
    if isinstance(v, (int, float)):
        return repr(v)
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"unsupported literal {v!r}")


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """``rows`` as a DataFrame with the DDL ``schema`` (one value per column, in order)."""
    fields = _fields(spark, schema)
    if not rows:
        return spark.range(0).selectExpr(*[f"CAST(NULL AS {t}) AS `{n}`" for n, t in fields])
    values = ", ".join(
        "(" + ", ".join(_sql_value(v) for v, _ in zip(row, fields, strict=True)) + ")" for row in rows
    )
    raw = ", ".join(f"c{i}" for i in range(len(fields)))
    typed = ", ".join(f"CAST(c{i} AS {t}) AS `{n}`" for i, (n, t) in enumerate(fields))
    return spark.sql(f"SELECT {typed} FROM VALUES {values} AS t({raw})")
