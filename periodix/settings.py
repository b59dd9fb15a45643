"""Business rules of the housing report, gathered in one place.

Everything a deployment may want to change -- the city served by the versioned
observation feed, unit scales, tier order, subtotal labels, the zero-day
threshold -- lives here instead of being spread through the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class ReportSettings:
    # City whose new-home figures may also come from the versioned observation feed.
    feed_city: str = "澜城"
    # Feed rows that carry the citywide new-home figure.
    feed_district: str = "citywide"
    feed_type: str = "new_home"
    # m² to 10,000 m²; project and supplement areas already arrive in 10,000 m².
    area_scale: Decimal = Decimal("0.0001")
    # Display order of tiers; unknown tiers sort after these and before the total.
    tier_order: tuple[str, ...] = ("T1", "T2", "T34")
    unmapped_tier: str = "UNMAPPED"
    all_tier: str = "ALL"
    total_city: str = "TOTAL"
    # A city fails a period when zero_days * den > days * num (strictly more than a third).
    zero_day_num: int = 1
    zero_day_den: int = 3
    # Upper bound on rows of a calendar-derived table that may be broadcast.
    broadcast_row_limit: int = 2_000_000
    # Independent table writes of a report job submitted at the same time.
    concurrent_writes: int = 4
    # Read the deal tables once per report job, cut to the report's days and kept
    # for all its panels. Worth it on sources not partitioned by day; on the
    # ingested, day-partitioned copy each scan already reads only its days.
    share_report_scans: bool = False
    # Property types and routes of the new-home configuration.
    new_routes: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "official_residential": ("new_residential", "official"),
            "official_all": ("new_all", "official"),
            "project": ("new_residential", "project"),
        }
    )
    resale_types: tuple[str, ...] = ("resale_residential", "resale_all")
    tiers: tuple[str, ...] = ("T1", "T2", "T34")


DEFAULT_SETTINGS = ReportSettings()
