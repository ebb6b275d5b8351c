"""Taxi and ride-hail trips: daily reports, rankings and performance marts."""

from millrace.plans.trips.hailing import (
    hail_base_cube,
    hail_daily_report,
    hail_top_bases,
    hail_top_routes,
)

__all__ = [
    "hail_base_cube",
    "hail_daily_report",
    "hail_top_bases",
    "hail_top_routes",
]
