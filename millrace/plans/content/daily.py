"""Daily news load from raw JSON array files into the posts and comments tables."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import cached
from millrace.operators.joins import flag_matches
from millrace.plans.content.news import (
    COMMENT_PAGE_SCHEMA,
    POST_SCHEMA,
    clean_comments,
    clean_posts,
    stage_as_csv,
)
from millrace.plans.content.threads import QUARANTINE_COLUMNS
from millrace.sources.folders import Folder
from millrace.sources.json_files import read_json_arrays
from millrace.sources.parquet import write_parquet
from millrace.workspace import Workspace

logger = logging.getLogger(__name__)

_ELEMENT_KEY = ["path", "element_no"]
_LOG_TABLE = "element_log"
_LOG_SCHEMA = """
    ingest_date date, endpoint string, outcome string,
    post_id bigint, stored_rows bigint, stored_chars bigint"""


def news_daily_run(
    spark: SparkSession, raw_dir: str, run_date: date, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the posts table with a day's posts, then the comments table with their comments.

    JSON array files are read from ``posts/DATE`` and ``comments/DATE`` under ``raw_dir``. Each
    endpoint has date-partitioned ``quarantine`` and ``staged`` directories and a ``serving`` table.
    Rerunning a date overwrites its previous output.

    Return one row per array element, with the number of rows and characters loaded from it. Its
    ``outcome`` is ``loaded``, ``orphan`` (a thread whose post is not stored), ``null_element`` or
    ``not_object``. The ``element_log`` table retains these rows for all dates.
    """
    workspace = Workspace(spark, output_dir)
    post_loader, comment_loader = (
        _EndpointLoad(workspace, name, run_date) for name in ("posts", "comments")
    )
    with post_loader.read(raw_dir, POST_SCHEMA) as posts_df, comment_loader.read(
        raw_dir, COMMENT_PAGE_SCHEMA
    ) as threads_df:
        posts_df = posts_df.withColumn("loaded", F.isnull("reason"))
        stored_posts_df = post_loader.serve(
            clean_posts(posts_df.filter("loaded"), _ELEMENT_KEY)
        )
        threads_df = flag_matches(
            threads_df, stored_posts_df, {"post_id": "post_id"}, "loaded"
        )
        stored_comments_df = comment_loader.serve(
            clean_comments(threads_df.filter("loaded"), _ELEMENT_KEY)
        )

        outcomes_df = post_loader.outcomes(
            posts_df, stored_posts_df, "content"
        ).unionByName(
            comment_loader.outcomes(threads_df, stored_comments_df, "clean_comment")
        )
        log_table = workspace.table(_LOG_TABLE)
        day = run_date.isoformat()
        log_table.replace_parts(
            outcomes_df.withColumn("day", F.lit(day)), "day", [day], label=day
        )
    return log_table.read([day])


def news_catch_up(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill available dates after the last loaded one, oldest first, and return the full log."""
    workspace = Workspace(spark, output_dir)
    raw_folder = Folder(spark, raw_dir)
    log_table = workspace.table(_LOG_TABLE)
    last_loaded_day = log_table.label or ""
    for day in sorted({*raw_folder.names("posts"), *raw_folder.names("comments")}):
        if re.fullmatch(r"\d{4}-\d\d-\d\d", day) and day > last_loaded_day:
            news_daily_run(spark, raw_dir, date.fromisoformat(day), workspace.root)
    return log_table.read_or_empty(_LOG_SCHEMA)


class _EndpointLoad:
    """Load one day of an endpoint's raw files into its serving table."""

    def __init__(self, workspace: Workspace, name: str, day: date):
        self._workspace = workspace
        self._name = name
        self._day = day

    @contextmanager
    def read(self, raw_dir: str, schema: str) -> Iterator[DataFrame]:
        """Quarantine invalid records and yield the decoded elements, cached within the context."""
        input_dir = f"{raw_dir}/{self._name}/{self._day}"
        decoded_df = read_json_arrays(
            self._workspace.spark,
            input_dir,
            f"id bigint, {schema}",
            quoted_integers=True,
        )
        with cached(decoded_df) as decoded_df:
            invalid_df = decoded_df.filter(F.isnotnull("reason")).select(
                QUARANTINE_COLUMNS
            )
            write_parquet(invalid_df, self._dated("quarantine"))
            elements_df = decoded_df.filter(F.isnotnull("element_no"))
            yield elements_df.selectExpr(
                *_ELEMENT_KEY, "reason", "document.id AS post_id", "document.*"
            )

    def serve(self, df: DataFrame) -> DataFrame:
        """Stage the rows as CSV, overwrite the serving table from those files, and return it."""
        staged_df = stage_as_csv(df, self._dated("staged"))
        serving_df = self._workspace.reload(f"{self._name}/serving", staged_df)
        logger.info("the table of %s now has %d rows", self._name, serving_df.count())
        return serving_df

    def outcomes(
        self, elements_df: DataFrame, serving_df: DataFrame, text_col: str
    ) -> DataFrame:
        """Return each element's outcome, with its row and character counts in the serving table."""
        metrics_df = serving_df.groupBy(_ELEMENT_KEY).agg(
            F.count("*").alias("stored_rows"),
            F.sum(F.length(text_col)).alias("stored_chars"),
        )
        outcome = F.coalesce(
            "reason", F.when(F.col("loaded"), "loaded").otherwise("orphan")
        )
        return elements_df.join(metrics_df, _ELEMENT_KEY, "left").select(
            F.lit(self._day).alias("ingest_date"),
            F.lit(self._name).alias("endpoint"),
            outcome.alias("outcome"),
            "post_id",
            *(
                F.when(F.isnull("reason"), F.coalesce(metric, F.lit(0))).alias(metric)
                for metric in ("stored_rows", "stored_chars")
            ),
        )

    def _dated(self, subdir: str) -> str:
        return self._workspace.path(self._name, subdir, f"ingest_date={self._day}")
