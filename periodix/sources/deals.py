"""Scans of the deal, inventory, feed and supplement sources.

Each scan applies its constant predicates and date bounds directly on the raw
columns, so Catalyst pushes them into the Parquet reader; config restrictions
are semi joins against the (small, but data-sized) config tables.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodix.functions.numbers import parse_area_text, rescale, round_half_up
from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources import config
from periodix.sources.tables import Sources

AREA = "decimal(24,6)"

DateRanges = list[tuple[date, date]] | None


def in_ranges(col: Column | str, ranges: DateRanges) -> Column:
    """Literal inclusive date bounds, as an OR of BETWEENs that Parquet can push down."""
    c = F.col(col) if isinstance(col, str) else col
    if ranges is None:
        return F.lit(True)
    if not ranges:
        return F.lit(False)
    cond = None
    for s, e in ranges:
        part = (c >= F.lit(s)) & (c <= F.lit(e))
        cond = part if cond is None else cond | part
    return cond


def ts_in_ranges(col: str, ranges: DateRanges) -> Column:
    """The same bounds on a timestamp column, by calendar day."""
    c = F.col(col)
    if ranges is None:
        return F.lit(True)
    if not ranges:
        return F.lit(False)
    cond = None
    for s, e in ranges:
        lo = datetime.combine(s, time.min)
        hi = datetime.combine(e + timedelta(days=1), time.min)
        part = (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))
        cond = part if cond is None else cond | part
    return cond


def clean_city(raw: Column | str) -> Column:
    """City name of the second source: trailing ASCII blanks dropped, other white space kept."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.rtrim(c, F.lit(" "))


def _official_types(settings: ReportSettings) -> list[str]:
    return sorted({pt for pt, kind in settings.new_routes.values() if kind == "official"})


def primary_new_area(src: Sources, ranges: DateRanges = None, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(city, data_date, deal_area) in 10,000 m² of official cities, from the primary source."""
    p = src.primary_deals.where(
        (F.col("date_type") == "day")
        & (F.col("dimension_type") == "city")
        & (F.col("segment") == "overall")
        & F.col("property_type").isin(*_official_types(settings))
        & in_ranges("data_date", ranges)
    )
    p = p.join(config.official_pairs(src, settings), ["city", "property_type"], "left_semi")
    return p.select("city", "data_date", rescale("deal_area", settings.area_scale).cast(AREA).alias("deal_area"))


def secondary_new_area(src: Sources, ranges: DateRanges = None, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """As :func:`primary_new_area`, from the second source, after cleaning its city names."""
    s = src.secondary_deals.where(
        (F.col("date_type") == "day")
        & (F.col("dimension_type") == "city")
        & (F.col("segment") == "overall")
        & F.col("property_type").isin(*_official_types(settings))
        & in_ranges("data_date", ranges)
    ).withColumn("city", clean_city("dimension_value"))
    s = s.join(config.official_pairs(src, settings), ["city", "property_type"], "left_semi")
    return s.select("city", "data_date", rescale("deal_area", settings.area_scale).cast(AREA).alias("deal_area"))


def project_new_area(src: Sources, ranges: DateRanges = None, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily residential area summed from projects, for project-routed cities; already in 10,000 m²."""
    pt, _ = settings.new_routes["project"]
    p = src.project_deals.where(
        (F.col("date_type") == "day")
        & (F.col("dimension_type") == "city")
        & (F.col("property_type") == pt)
        & in_ranges("data_date", ranges)
    ).withColumnRenamed("dimension_value", "city")
    p = p.join(config.project_keys(src, settings), "city", "left_semi")
    return p.select("city", "data_date", F.col("deal_area").cast(AREA).alias("deal_area"))


def newest_versions(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Per observation (``keys``), the version with the latest create_time; ties: the higher area, NULL lowest.

    Returns ``keys``, create_time and the parsed area. A max over an ordering
    struct keeps one row per key with a map-side partial step, so an observation
    with many versions is never gathered whole in one task.
    """
    best = feed.groupBy(*keys).agg(
        F.max(F.struct("create_time", parse_area_text("area").alias("area"))).alias("v")
    )
    return best.select(*keys, F.col("v.create_time").alias("create_time"), F.col("v.area").alias("area"))


def latest_revisions(src: Sources, ranges: DateRanges = None) -> DataFrame:
    """(district, type, data_time, create_time, area): the newest version of every feed observation."""
    f = src.revision_feed.where(ts_in_ranges("data_time", ranges))
    return newest_versions(f, ["district", "type", "data_time"])


def feed_daily_area(src: Sources, ranges: DateRanges = None, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily citywide new-home area of the feed city from the versioned observation feed.

    Per observation time the latest version wins (ties: the higher area); the
    observations of a day are then added, divided by 10,000 and rounded half-up
    to 2 decimals. A day whose observations are all unparseable gives NULL.
    """
    f = src.revision_feed.where(
        (F.col("district") == settings.feed_district)
        & (F.col("type") == settings.feed_type)
        & ts_in_ranges("data_time", ranges)
    )
    return daily_feed_totals(newest_versions(f, ["data_time"]), settings)


def daily_feed_totals(latest: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(city, data_date, deal_area) of the feed city from the newest version (data_time, area) of each observation."""
    daily = latest.groupBy(F.to_date("data_time").alias("data_date")).agg(F.sum("area").alias("area"))
    return daily.select(
        F.lit(settings.feed_city).alias("city"),
        "data_date",
        round_half_up(rescale("area", settings.area_scale), 2).cast(AREA).alias("deal_area"),
    )


def primary_resale_units(src: Sources, ranges: DateRanges = None) -> DataFrame:
    """(city, data_date, deal_units) of configured resale (city, property_type) pairs."""
    p = src.primary_deals.where(
        (F.col("date_type") == "day") & (F.col("dimension_type") == "city") & in_ranges("data_date", ranges)
    )
    p = p.join(config.resale_pairs(src), ["city", "property_type"], "left_semi")
    return p.select("city", "data_date", "deal_units")


def secondary_resale_units(src: Sources, ranges: DateRanges = None) -> DataFrame:
    s = src.secondary_deals.where(
        (F.col("date_type") == "day") & (F.col("dimension_type") == "city") & in_ranges("data_date", ranges)
    ).withColumn("city", clean_city("dimension_value"))
    s = s.join(config.resale_pairs(src), ["city", "property_type"], "left_semi")
    return s.select("city", "data_date", "deal_units")


def inventory_snapshots(src: Sources, dates: list[date] | None, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(city, snapshot_date, inventory_units, inventory_area) for configured inventory cities.

    Only rows dated exactly on a snapshot date count; without ``dates`` every day is one. Among differing rows of one
    city and date the higher area wins, NULL last. Area is in 10,000 m², rounded
    half-up to 2 decimals per city before any total is taken.
    """
    pt, _ = settings.new_routes["official_residential"]
    p = src.primary_deals.where(
        (F.col("date_type") == "day")
        & (F.col("dimension_type") == "city")
        & (F.col("property_type") == pt)
        & (F.col("segment") == "overall")
        & (F.lit(True) if dates is None else F.col("data_date").isin(*sorted(set(dates))))
    )
    p = p.join(config.inventory_keys(src), "city", "left_semi")
    best = p.groupBy("city", "data_date").agg(
        F.max(
            F.struct(
                F.col("inventory_area").isNotNull().alias("has_area"),
                F.col("inventory_area").alias("area"),
                F.col("inventory_units").isNotNull().alias("has_units"),
                F.col("inventory_units").alias("units"),
            )
        ).alias("v")
    )
    return best.select(
        "city",
        F.col("data_date").alias("snapshot_date"),
        F.col("v.units").alias("inventory_units"),
        round_half_up(rescale("v.area", settings.area_scale), 2).cast("decimal(20,2)").alias("inventory_area"),
    )


def latest_supplement(src: Sources, ranges: DateRanges = None) -> DataFrame:
    """(market, city, data_date, value): per key, the entry with the highest row_no, even if NULL.

    ``max_by`` keeps the value of the highest row_no whether or not it is NULL,
    and its buffer is fixed-width, so this is a hash aggregation.
    """
    s = src.supplement.where(in_ranges("data_date", ranges))
    return s.groupBy("market", "city", "data_date").agg(F.max_by("value", "row_no").alias("value"))


def report_scope(
    src: Sources, ranges: DateRanges, dates: list[date] | None = None, enabled: bool = True
) -> tuple[Sources, list[DataFrame]]:
    """``src`` with the two deal tables cut to the city-level daily rows of one report's days, and kept.

    A report job derives several tables from the same days (new-home and resale
    panels, inventory snapshots); each would otherwise scan the deal tables on
    its own. The cut is read once, with the day bounds pushed into the scan,
    and kept (memory, spilling to disk) for all of them. The caller unpersists
    the returned frames when its writes are done. With ``enabled`` false,
    ``src`` is returned unchanged and nothing is kept.
    """
    if not enabled:
        return src, []
    days = in_ranges("data_date", ranges)
    if dates:
        days = days | F.col("data_date").isin(*sorted(set(dates)))
    city_days = (F.col("date_type") == "day") & (F.col("dimension_type") == "city") & days
    kept = [src.primary_deals.where(city_days), src.secondary_deals.where(city_days)]
    for df in kept:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    return src.with_tables(primary_deals=kept[0], secondary_deals=kept[1]), kept
