"""Config tables: which cities are in scope, where their figures come from, and their tiers.

Config tables are small, but they grow with the number of cities, so they are
joined, never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources.tables import Sources


def route_expr(settings: ReportSettings = DEFAULT_SETTINGS):
    """Route name of a cfg_new row, NULL for a combination that matches no route."""
    expr = None
    for name, (ptype, kind) in settings.new_routes.items():
        cond = (F.col("property_type") == ptype) & (F.col("source_kind") == kind)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def new_routes(src: Sources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(city, route, zero_fill): one row per routed new-home city and route.

    zero_fill is true when any cfg_new row of the city asks for it.
    """
    cfg = src.cfg_new
    fill = cfg.groupBy("city").agg(F.bool_or(F.coalesce("zero_fill", F.lit(False))).alias("zero_fill"))
    routed = cfg.select("city", route_expr(settings).alias("route")).where(F.col("route").isNotNull())
    return routed.distinct().join(fill, "city", "left")


def new_cities(src: Sources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(city, zero_fill): distinct new-home cities on any route.

    One aggregation over cfg_new: a city is kept when any of its rows is on a
    route, and zero_fill is true when any of its rows asks for it.
    """
    return (
        src.cfg_new.groupBy("city")
        .agg(
            F.bool_or(route_expr(settings).isNotNull()).alias("routed"),
            F.bool_or(F.coalesce("zero_fill", F.lit(False))).alias("zero_fill"),
        )
        .where(F.col("routed"))
        .select("city", "zero_fill")
    )


def official_pairs(src: Sources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(city, property_type) pairs whose figures come from the official sources.

    Like the other ``*_pairs`` and ``*_keys`` helpers this is the build side of a
    semi join, which ignores repeats, so it is not deduplicated: that saves a
    shuffle per scan.
    """
    conds = [
        (F.col("property_type") == pt) & (F.col("source_kind") == kind)
        for name, (pt, kind) in settings.new_routes.items()
        if kind == "official"
    ]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return src.cfg_new.where(cond).select("city", "property_type")


def project_keys(src: Sources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cities routed to the project source (semi-join side, may repeat)."""
    pt, kind = settings.new_routes["project"]
    return src.cfg_new.where((F.col("property_type") == pt) & (F.col("source_kind") == kind)).select("city")


def resale_pairs(src: Sources) -> DataFrame:
    """(city, property_type) pairs of the resale config (semi-join side, may repeat)."""
    return src.cfg_resale.select("city", "property_type")


def resale_cities(src: Sources) -> DataFrame:
    return src.cfg_resale.select("city").distinct()


def inventory_cities(src: Sources) -> DataFrame:
    return src.cfg_inventory.select("city").distinct()


def inventory_keys(src: Sources) -> DataFrame:
    """Cities whose inventory is reported (semi-join side, may repeat)."""
    return src.cfg_inventory.select("city")


def latest_tiers(src: Sources) -> DataFrame:
    """(city, tier): for each city of cfg_tier, the tier of its highest row_no.

    A max over a struct keeps this a map-side-combined aggregation even when one
    city has many config rows.
    """
    return (
        src.cfg_tier.groupBy("city")
        .agg(F.max(F.struct("row_no", "tier")).alias("t"))
        .select("city", F.col("t.tier").alias("tier"))
    )


def tier_of(cities: DataFrame, src: Sources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Attach the tier to ``cities`` (which has a ``city`` column); no tier gives UNMAPPED."""
    return cities.join(latest_tiers(src), "city", "left").withColumn(
        "tier", F.coalesce("tier", F.lit(settings.unmapped_tier))
    )


def tier_lookup(src: Sources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(city, tier) for every distinct city of the new, resale and inventory config."""
    cities = (
        src.cfg_new.select("city")
        .unionByName(src.cfg_resale.select("city"))
        .unionByName(src.cfg_inventory.select("city"))
        .distinct()
    )
    return tier_of(cities, src, settings)


def config_entries(src: Sources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All config entries in one validated table, one row per distinct entry.

    valid marks usable entries: new-home rows on a route, known resale property
    types and known tiers; only the highest row_no of a city counts for tiers.
    """
    new = src.cfg_new.select(
        F.lit("new").alias("config"),
        "city",
        "property_type",
        "source_kind",
        "zero_fill",
        F.lit(None).cast("string").alias("tier"),
        route_expr(settings).isNotNull().alias("valid"),
    )
    resale = src.cfg_resale.select(
        F.lit("resale").alias("config"),
        "city",
        "property_type",
        F.lit(None).cast("string").alias("source_kind"),
        F.lit(None).cast("boolean").alias("zero_fill"),
        F.lit(None).cast("string").alias("tier"),
        F.coalesce(F.col("property_type").isin(*settings.resale_types), F.lit(False)).alias("valid"),
    )
    inventory = src.cfg_inventory.select(
        F.lit("inventory").alias("config"),
        "city",
        F.lit(None).cast("string").alias("property_type"),
        F.lit(None).cast("string").alias("source_kind"),
        F.lit(None).cast("boolean").alias("zero_fill"),
        F.lit(None).cast("string").alias("tier"),
        F.lit(True).alias("valid"),
    )
    tier = latest_tiers(src).select(
        F.lit("tier").alias("config"),
        "city",
        F.lit(None).cast("string").alias("property_type"),
        F.lit(None).cast("string").alias("source_kind"),
        F.lit(None).cast("boolean").alias("zero_fill"),
        "tier",
        F.coalesce(F.col("tier").isin(*settings.tiers), F.lit(False)).alias("valid"),
    )
    return new.unionByName(resale).unionByName(inventory).unionByName(tier).distinct()


def invalid_entries(src: Sources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Config entries that no job will use; report jobs publish them with the report."""
    return config_entries(src, settings).where(~F.col("valid"))
