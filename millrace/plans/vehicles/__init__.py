"""Motorcycle sales: trends over time, price anomalies and cleaned exports."""

from millrace.plans.vehicles.anomalies import (
    dealer_anomaly_counts,
    vehicle_anomaly_rate,
    vehicle_iqr_outliers,
    vehicle_zscore_outliers,
)
from millrace.plans.vehicles.exports import (
    outside_store_publish,
    vehicle_sales_clean_export,
    vehicle_trimmed_summary,
)
from millrace.plans.vehicles.trends import (
    holiday_sales_calendar,
    vehicle_box_stats,
    vehicle_sales_density,
    vehicle_sales_resample,
)

__all__ = [
    "dealer_anomaly_counts",
    "holiday_sales_calendar",
    "outside_store_publish",
    "vehicle_anomaly_rate",
    "vehicle_box_stats",
    "vehicle_iqr_outliers",
    "vehicle_sales_clean_export",
    "vehicle_sales_density",
    "vehicle_sales_resample",
    "vehicle_trimmed_summary",
    "vehicle_zscore_outliers",
]
