"""Declared schemas of the input tables and a reader that applies them.

Every table is read with an explicit schema, never inferred, so a changed
upstream file fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "primary_deals": (
        "city STRING, data_date DATE, property_type STRING, segment STRING, date_type STRING, "
        "dimension_type STRING, district STRING, deal_area DECIMAL(18,2), deal_units BIGINT, "
        "inventory_units BIGINT, inventory_area DECIMAL(18,2), loaded_at TIMESTAMP_NTZ"
    ),
    "secondary_deals": (
        "dimension_value STRING, data_date DATE, property_type STRING, segment STRING, "
        "date_type STRING, dimension_type STRING, deal_area DECIMAL(18,2), deal_units BIGINT, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "project_deals": (
        "dimension_value STRING, data_date DATE, property_type STRING, date_type STRING, "
        "dimension_type STRING, deal_area DECIMAL(24,6)"
    ),
    "revision_feed": (
        "district STRING, type STRING, data_time TIMESTAMP_NTZ, area STRING, create_time TIMESTAMP_NTZ"
    ),
    "supplement": (
        "market STRING, city STRING, data_date DATE, value DECIMAL(24,6), row_no BIGINT, remark STRING"
    ),
    "cfg_new": "city STRING, property_type STRING, source_kind STRING, zero_fill BOOLEAN",
    "cfg_resale": "city STRING, property_type STRING",
    "cfg_inventory": "city STRING",
    "cfg_tier": "city STRING, tier STRING, row_no BIGINT",
    "holidays": "holiday_date DATE",
}


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored under ``root`` with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path)


@dataclass
class Sources:
    """The input tables of one report run, read lazily from a folder of Parquet files.

    Any table can be replaced by an already built DataFrame (``overrides``), which
    is how corrected copies and test inputs enter the same jobs.
    """

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] | None = None
    _read: dict[str, DataFrame] = field(default_factory=dict, repr=False, compare=False)

    def table(self, name: str) -> DataFrame:
        """The table as a DataFrame, read once per Sources object.

        A job touches the same table in several branches (a config table
        restricts several scans); reading it once lists its files once, which
        matters when a table is a folder of many thousands of files.
        """
        if self.overrides and name in self.overrides:
            return self.overrides[name]
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]

    def with_tables(self, **frames: DataFrame) -> "Sources":
        merged = dict(self.overrides or {})
        merged.update(frames)
        return Sources(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
