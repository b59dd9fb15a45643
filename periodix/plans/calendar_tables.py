"""Calendar tables over the dates present in the data.

These expand every distinct data date (or every Sunday / month-end among them)
into the report calendar with native Column expressions, so the calendar can
be inspected, joined or audited like any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodix.functions import dates as D
from periodix.sources.tables import Sources


def data_dates(src: Sources) -> DataFrame:
    """Distinct data dates of the primary source, as column ``d``."""
    return src.primary_deals.select(F.col("data_date").alias("d")).where(F.col("d").isNotNull()).distinct()


def report_weeks(src: Sources) -> DataFrame:
    d = F.col("d")
    return data_dates(src).select(
        "d", D.week_start(d).alias("week_start"), D.report_week_no(d).cast("int").alias("week_no"), D.report_week_label(d).alias("label")
    )


def same_weekday_ly(src: Sources) -> DataFrame:
    return data_dates(src).select("d", D.same_weekday_ly("d").alias("ly_date"))


def trailing_intervals(src: Sources, n: int = 6) -> DataFrame:
    start, end = D.trailing_interval("d", n)
    return data_dates(src).select("d", start.alias("start_date"), end.alias("end_date"))


def mtd_ranges(src: Sources) -> DataFrame:
    r = data_dates(src).where(D.is_sunday("d")).select(F.col("d").alias("report_date"))
    cols = D.mtd_ranges("report_date")
    return r.select("report_date", *[c.alias(k) for k, c in cols.items()])


def month_ranges(src: Sources) -> DataFrame:
    r = data_dates(src).where(D.is_month_end("d")).select(F.col("d").alias("report_date"))
    cols = D.month_ranges("report_date")
    return r.select("report_date", *[c.alias(k) for k, c in cols.items()])


def scan_envelopes(src: Sources) -> DataFrame:
    r = data_dates(src).where(D.is_sunday("d")).select(F.col("d").alias("report_date"))
    cols = D.scan_envelope("report_date")
    return r.select("report_date", *[c.alias(k) for k, c in cols.items()])


def recent_periods(src: Sources) -> DataFrame:
    """Last eight report weeks of each Sunday and last six months of each month-end, oldest first."""
    dd = data_dates(src)
    weeks = dd.where(D.is_sunday("d")).select(
        F.lit("week").alias("grain"),
        F.col("d").alias("report_date"),
        F.posexplode(F.sequence(F.date_sub("d", 56), F.date_sub("d", 7), F.expr("interval 7 days"))).alias("idx", "start_date"),
    ).withColumn("end_date", F.date_add("start_date", 6)).withColumn("last4", F.col("idx") >= 4)
    months = dd.where(D.is_month_end("d")).select(
        F.lit("month").alias("grain"),
        F.col("d").alias("report_date"),
        F.posexplode(
            F.sequence(F.add_months(D.month_start("d"), -5), D.month_start("d"), F.expr("interval 1 month"))
        ).alias("idx", "start_date"),
    ).withColumn("end_date", F.last_day("start_date")).withColumn("last4", F.col("idx") >= 2)
    return weeks.unionByName(months).select(
        "grain", "report_date", F.col("idx").cast("int").alias("idx"), "start_date", "end_date", "last4"
    )


def month_labels(src: Sources) -> DataFrame:
    m = data_dates(src).select(D.month_start("d").alias("month_start")).distinct()
    return m.select("month_start", D.month_label("month_start").alias("label"), D.short_month_label("month_start").alias("short_label"))


def default_anchors(src: Sources) -> DataFrame:
    return data_dates(src).select(
        "d", D.default_weekly_anchor("d").alias("weekly"), D.default_monthly_anchor("d").alias("monthly")
    )


def period_headers(src: Sources) -> DataFrame:
    """Display headers of the comparison tables' value columns, for every Sunday and month-end in the data.

    Periods are named by report week or month; growth and last-year columns name the latest one.
    """
    dd = data_dates(src)
    week_no = [F.lpad(D.report_week_no(F.date_sub("d", 7 * k + 7)).cast("string"), 2, "0") for k in range(4)]
    month_no = [F.month(F.add_months(D.month_start("d"), -k)).cast("string") for k in range(4)]
    grains = [
        dd.where(is_report_date).select(
            F.lit(grain).alias("grain"),
            F.col("d").alias("report_date"),
            F.lit(prefix).alias("prefix"),
            *[F.concat(n, F.lit(unit)).alias(f"p{k}") for k, n in enumerate(numbers)],
        )
        for grain, is_report_date, prefix, numbers, unit in (
            ("weekly", D.is_sunday("d"), "去年第", week_no, "周"),
            ("monthly", D.is_month_end("d"), "去年", month_no, "月"),
        )
    ]
    tables = grains[0].unionByName(grains[1])
    markets = [F.struct(F.lit(m).alias("market"), F.lit(t).alias("traded")) for m, t in (("new", "成交面积"), ("resale", "成交套数"))]
    tables = tables.withColumn("m", F.explode(F.array(*markets)))
    headers = {f"p{k}": F.col(f"p{k}") for k in (3, 2, 1, 0)} | {
        "pop": F.concat("p0", F.lit("环比")),
        "yoy": F.concat("p0", F.lit("同比")),
        "ly": F.concat("prefix", "p0", "m.traded"),
    }
    return tables.select(
        F.concat("grain", F.lit("_compare_"), "m.market").alias("report_table"),
        "report_date",
        F.explode(F.create_map(*[x for name, text in headers.items() for x in (F.lit(name), text)])).alias("column_name", "header"),
    )
