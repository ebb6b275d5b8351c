"""Enrich the ratings stream with current member data for a serving table, alerts and dashboards.

Every job updates the member table first. Redelivered ratings are deduplicated, late ratings are
included, and ratings from unknown or deleted members are dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ordering import top_k
from millrace.plans.members.changes import build_member_replica
from millrace.streaming.deliveries import deduplicate_batch
from millrace.streaming.running import (
    AVAILABLE_NOW,
    BatchHandler,
    Pace,
    foreach_batch_writer,
    run_streams,
)
from millrace.streaming.sinks import append_batch
from millrace.streaming.tallies import update_counts, median_from_counts, window_start
from millrace.streaming.topics import Source, from_messages, stream_source
from millrace.workspace import Workspace

Transform = Callable[[DataFrame], DataFrame]

_RATING_SCHEMA = """
    rating_id bigint, member_id bigint, stars int, channel string, message string,
    rated_at timestamp_ntz"""
_MEMBER_FIELDS = ["first_name", "last_name", "email", "club_status"]


def ratings_enriched(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write deduplicated ratings with the member's name, email and status to the serving table."""
    feed = _RatingsFeed(Workspace(spark, output_dir), source, pace)
    return feed.into_table("enriched_ratings", lambda ratings: ratings)


def unhappy_member_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    max_stars: int = 2,
    status: str = "platinum",
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write one alert to the outbox for each low rating from a member with the given status.

    If the email or message is null, the alert text is null too. Such alerts are routed to the
    general channel, and the outbox stores the full record as JSON for manual review.
    """

    def build_alerts(ratings: DataFrame) -> DataFrame:
        text = F.concat(
            F.lit("`"), "email", F.lit("` just left a bad review\n> "), "message"
        )
        return ratings.filter(F.col("club_status") == status).select(
            "rating_id",
            "member_id",
            "stars",
            F.when(text.isNull(), "general")
            .otherwise("unhappy-customers")
            .alias("alert_channel"),
            text.alias("alert_text"),
            F.when(text.isNull(), F.to_json(F.struct("*"))).alias("raw_record"),
        )

    feed = _RatingsFeed(
        Workspace(spark, output_dir), source, pace, f"stars <= {max_stars:d}"
    )
    return feed.into_table("alert_outbox", build_alerts).drop("raw_record")


def ratings_by_channel(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    window: str = "2 hours",
    top_n: int = 5,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain rating counts per time window for the top channels by cumulative rating count."""

    def select_group_keys(ratings: DataFrame) -> DataFrame:
        start = window_start("rated_at", window).alias("window_start")
        return ratings.select("rating_id", start, "channel")

    def build_panel(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("channel").agg(F.sum("tally").alias("total"))
        top_channels = top_k(totals, [F.desc("total"), "channel"], top_n)
        top_counts = counts.join(top_channels, "channel", "left_semi")
        return top_counts.select(
            "window_start", "channel", F.col("tally").alias("rating_count")
        )

    feed = _RatingsFeed(
        Workspace(spark, output_dir), source, pace, "channel IS NOT NULL"
    )
    return feed.into_dashboard("ratings_by_channel", select_group_keys, build_panel)


def ratings_median_by_status(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    window: str = "2 hours",
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the exact median star rating per time window and club status."""

    def select_group_keys(ratings: DataFrame) -> DataFrame:
        start = window_start("rated_at", window).alias("window_start")
        with_status = ratings.filter(F.isnotnull("club_status"))
        return with_status.select("rating_id", start, "club_status", "stars")

    def build_panel(counts: DataFrame) -> DataFrame:
        medians = median_from_counts(counts, ["window_start", "club_status"], "stars")
        return medians.withColumnsRenamed(
            {"total": "rating_count", "median": "median_stars"}
        )

    feed = _RatingsFeed(Workspace(spark, output_dir), source, pace, "stars IS NOT NULL")
    return feed.into_dashboard(
        "ratings_median_by_status", select_group_keys, build_panel
    )


def ratings_top_people(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    top_n: int = 5,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the top last names by rating count, along with the total number of ratings."""

    def build_panel(counts: DataFrame) -> DataFrame:
        name_counts = counts.filter(F.isnotnull("last_name")).withColumnRenamed(
            "tally", "rating_count"
        )
        ranking = top_k(name_counts, [F.desc("rating_count"), "last_name"], top_n)
        return ranking.withColumn("total_ratings", counts.agg(F.sum("tally")).scalar())

    feed = _RatingsFeed(Workspace(spark, output_dir), source, pace)
    return feed.into_dashboard(
        "ratings_top_people",
        lambda ratings: ratings.select("rating_id", "last_name"),
        build_panel,
    )


def _decode_ratings(messages: DataFrame) -> DataFrame:
    return from_messages(messages.filter(F.isnotnull("value")), _RATING_SCHEMA).drop(
        "message_key"
    )


class _RatingsFeed:
    """A ratings stream filtered by a SQL predicate, deduplicated and joined to current members."""

    def __init__(
        self, workspace: Workspace, source: Source, pace: Pace, where: str = "true"
    ):
        self._workspace = workspace
        self._pace = pace
        self._members, self._member_stream = build_member_replica(
            workspace, source, pace
        )
        ratings = stream_source(
            workspace.spark, source, "ratings", _decode_ratings, pace
        )
        self._ratings = ratings.filter(where)

    def into_table(
        self, name: str, transform: Transform, on_append: BatchHandler | None = None
    ) -> DataFrame:
        """Transform and append each batch, then pass the appended rows to ``on_append``, if given.

        ``transform`` must preserve ``rating_id``, the deduplication key.
        """
        table = self._workspace.table(name)

        def write_batch(batch: DataFrame, label: str) -> None:
            new_ratings = deduplicate_batch(batch, table, "rating_id")
            append_batch(table, transform(self._enriched(new_ratings)), label)
            if on_append is not None:
                on_append(table.read([label]), label)

        streams = {
            "members": self._member_stream,
            name: foreach_batch_writer(self._ratings, write_batch),
        }
        run_streams(self._workspace, streams, self._pace)
        return table.read()

    def into_dashboard(
        self, name: str, select_group_keys: Transform, build_panel: Transform
    ) -> DataFrame:
        """Update the running counts per group and rebuild the panel from them after each batch."""
        counts_table = self._workspace.table(f"{name}/tally")
        panel_table = self._workspace.table(f"{name}/panel")

        def refresh_panel(ratings: DataFrame, label: str) -> None:
            update_counts(counts_table, ratings.drop("rating_id"), label)
            panel_table.replace(build_panel(counts_table.read()), label)

        self.into_table(f"{name}/counted", select_group_keys, refresh_panel)
        return panel_table.read()

    def _enriched(self, ratings: DataFrame) -> DataFrame:
        joined = ratings.join(self._members.current(), "member_id")
        return joined.select(*ratings.columns, *_MEMBER_FIELDS)
