"""Report tables that readers see whole: the old ones or the new ones, never a part.

A run writes all its tables to a folder of its own. Only then does one small
file, added to a list, say that these tables and report dates are found there
from now on. Nothing that readers use is overwritten or removed, so a run that
fails or is stopped at any point leaves the reports as they were.
``replaced_runs`` names the folders that no report needs any more; whoever
owns the storage may remove them at a quiet time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodix.operators.compare import POSITION, report_position
from periodix.operators.ordering import number_rows
from periodix.session import run_folder
from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources.literal import literal_table
from periodix.sources.sinks import store_together

ENTRY = "sequence BIGINT, run STRING, report_table STRING, report_date DATE, row_count BIGINT, fields STRING"
KEYS = ["report_table", "report_date"]


def write_run(tables: dict[str, DataFrame], root: str, run: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write ``tables`` with their row order to the folder of ``run``; returns (report_table, report_date, row_count)."""
    spark = next(iter(tables.values())).sparkSession
    placed = {
        name: df.select(F.lit(name).alias("report_table"), "*", *report_position(df, settings)) for name, df in tables.items()
    }
    rows = store_together(placed, run_folder(spark, "report-parts"), settings.concurrent_writes)
    numbered = number_rows(rows, KEYS, list(POSITION)).drop(*POSITION)
    folder = f"{root}/runs/run={run}"
    numbered.write.partitionBy(*KEYS).parquet(folder)
    written = spark.read.schema(numbered.schema).parquet(folder)
    return written.groupBy(*KEYS).agg(F.count("*").alias("row_count"))


def list_run(
    spark: SparkSession, root: str, run: str, fields: dict[str, str], counts: dict[tuple[str, date], int]
) -> None:
    """Say that the tables and dates of ``counts`` are found in the folder of ``run`` from now on."""
    last = _entries(spark, root).agg(F.max("sequence")).first()[0] or 0
    entries = [(last + 1, run, name, day, n, fields[name]) for (name, day), n in sorted(counts.items())]
    literal_table(spark, entries, ENTRY).coalesce(1).write.mode("append").parquet(f"{root}/published")


def publish(
    tables: dict[str, DataFrame],
    root: str,
    report_dates: Sequence[date] = (),
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> None:
    """Replace the report dates found in ``tables``, and ``report_dates`` even where a table has no row for them.

    All tables change at the same moment. Each gets a ``sort_key`` that numbers
    its rows in report order within the report date.
    """
    spark = next(iter(tables.values())).sparkSession
    run = uuid.uuid4().hex
    counts = {(name, day): 0 for name in tables for day in report_dates}
    counts |= {(r.report_table, r.report_date): r.row_count for r in write_run(tables, root, run, settings).collect()}
    if counts:
        list_run(spark, root, run, {name: df.schema.json() for name, df in tables.items()}, counts)


def _entries(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(ENTRY).parquet(f"{root}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return literal_table(spark, [], ENTRY)


def _newest(spark: SparkSession, root: str) -> DataFrame:
    """The entry that counts for each table and report date."""
    newest = F.max(F.struct("sequence", "run", "row_count", "fields")).alias("newest")
    return _entries(spark, root).groupBy(*KEYS).agg(newest).select(*KEYS, "newest.*")


def _read(spark: SparkSession, root: str, entries: list[Row], fields: StructType) -> DataFrame:
    """The rows that ``entries`` name; only their folders are listed and read."""
    schema = StructType([f for f in fields if f.name != "report_date"])
    schema = schema.add("sort_key", "integer").add("run", "string").add("report_table", "string").add("report_date", "date")
    paths = [f"{root}/runs/run={e.run}/report_table={e.report_table}/report_date={e.report_date}" for e in entries if e.row_count]
    if not paths:
        return spark.createDataFrame([], schema).drop("run")
    return spark.read.schema(schema).option("basePath", f"{root}/runs").parquet(*paths).drop("run")


def read_report_tables(spark: SparkSession, root: str, names: Sequence[str], report_date: date | None = None) -> DataFrame:
    """The named tables below each other, with ``report_table`` and ``sort_key``; columns that a table lacks are null."""
    entries = _newest(spark, root).where(F.col("report_table").isin(*names))
    if report_date is not None:
        entries = entries.where(F.col("report_date") == F.lit(report_date))
    found = entries.collect()
    missing = set(names) - {e.report_table for e in found}
    if missing:
        raise ValueError(f"no published report table {sorted(missing)} below {root}")
    fields: dict = {}
    for e in sorted(found, key=lambda e: e.sequence):
        fields |= {f.name: f for f in StructType.fromJson(json.loads(e.fields))}
    return _read(spark, root, found, StructType(list(fields.values())))


def read_report_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One published table with all its report dates and its ``sort_key``."""
    return read_report_tables(spark, root, [name]).drop("report_table")


def row_counts(spark: SparkSession, root: str, report_date: date) -> DataFrame:
    """(table, report_date, row_count) of what readers see of ``report_date``."""
    found = _newest(spark, root).where(F.col("report_date") == F.lit(report_date))
    return found.select(F.col("report_table").alias("table"), "report_date", "row_count")


def replaced_runs(spark: SparkSession, root: str) -> DataFrame:
    """(run): listed runs of which newer ones have replaced every table and date."""
    return _entries(spark, root).select("run").distinct().join(_newest(spark, root), "run", "left_anti")
