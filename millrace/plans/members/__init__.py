"""Jobs for club member change data capture (CDC) and the member ratings stream."""

from millrace.plans.members.changes import (
    change_topic_ingest,
    member_changes_unwrap,
    member_table_replica,
    portable_text_columns,
)
from millrace.plans.members.live_ratings import (
    ratings_by_channel,
    ratings_enriched,
    ratings_median_by_status,
    ratings_top_people,
    unhappy_member_alerts,
)
from millrace.plans.members.polls import (
    member_change_merge,
    member_changes_export,
    member_changes_since,
)
from millrace.plans.members.rating_metrics import (
    member_rating_lists,
    metric_rolling_window,
    metrics_by_grain,
)

__all__ = [
    "change_topic_ingest",
    "member_change_merge",
    "member_changes_export",
    "member_changes_since",
    "member_changes_unwrap",
    "member_rating_lists",
    "member_table_replica",
    "metric_rolling_window",
    "metrics_by_grain",
    "portable_text_columns",
    "ratings_by_channel",
    "ratings_enriched",
    "ratings_median_by_status",
    "ratings_top_people",
    "unhappy_member_alerts",
]
