"""Extract match results and stock quotes from scraped HTML pages."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import checkpoint
from millrace.functions.dates import parse_date
from millrace.functions.markup import (
    cell_text,
    extract_element_text,
    extract_row_cells,
    table_rows,
)
from millrace.functions.predicates import involves_entity
from millrace.functions.strings import parse_decimal
from millrace.operators.incremental import IncrementalTable, iter_pending_batches
from millrace.operators.shaping import with_column_evaluated_once
from millrace.operators.timeseries import pivot_latest
from millrace.sources.cursor import Cursor
from millrace.sources.parquet import cluster_for_write, read_table, write_parquet
from millrace.sources.stores import Store
from millrace.sources.versioned import VersionedTable
from millrace.workspace import Workspace

_MATCH_CELLS = ["date", "home_team", "score", "away_team"]


def team_matches_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    team: str = "Brindlemoor Rovers",
) -> DataFrame:
    """Write a team's home and away matches from HTML result tables, partitioned by date.

    ``row_no`` is the 1-based position of the table row in its page. Every row also includes the
    dates of the team's first and last match.
    """
    pages = _read_pages(spark, data_dir, "matches")
    html_rows = pages.select(
        "scrape_id", F.posexplode(table_rows("html")).alias("at", "row")
    )
    all_matches = (
        with_column_evaluated_once(html_rows, "cells", extract_row_cells("row"))
        .filter(F.size("cells") >= len(_MATCH_CELLS))
        .withColumns(
            {name: cell_text(F.get("cells", i)) for i, name in enumerate(_MATCH_CELLS)}
        )
        .withColumns(
            {"row_no": F.col("at") + 1, "match_date": parse_date("date", "dd-MM-yyyy")}
        )
        .select("scrape_id", "row_no", "match_date", "home_team", "score", "away_team")
    )
    team_matches = checkpoint(
        all_matches.filter(involves_entity(team, ["home_team", "away_team"]))
    )
    first_date, last_date = team_matches.agg(
        F.min("match_date"), F.max("match_date")
    ).first()
    result_df = team_matches.withColumns(
        {
            "first_date": F.lit(first_date).cast("date"),
            "last_date": F.lit(last_date).cast("date"),
        }
    )
    output_path = Workspace(spark, output_dir).path("team_matches")
    write_parquet(
        cluster_for_write(result_df, ["match_date"]), output_path, ["match_date"]
    )
    return result_df


def quote_history_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tickers: Sequence[str] = ("KVQA", "LMQB", "ZNQC"),
    second_store: Store | None = None,
) -> DataFrame:
    """Append pending batches to the price history, with one row per poll and one column per ticker.

    Only polls newer than the latest stored poll are appended, so late-arriving data is dropped.
    Appended rows are also published to ``second_store``, which defaults to a JSON directory.
    """
    workspace = Workspace(spark, output_dir)
    history = IncrementalTable(workspace.table("quote_history"))
    price = parse_decimal(
        extract_element_text("html", "data-field", "regularMarketPrice")
    )
    quotes = _read_pages(spark, data_dir, "quote").withColumn("price", price)
    ticker_cols = {ticker: ticker.lower() for ticker in tickers}
    for run_date, batch_df in iter_pending_batches(
        quotes, "batch_date", history.storage.label
    ):
        polls = pivot_latest(
            batch_df, "fetched_at", "subject", "price", "scrape_id", ticker_cols
        )
        prices = polls.select(
            "fetched_at", F.lit(run_date).alias("batch_date"), *ticker_cols.values()
        )
        history.append_newer(prices, "fetched_at", run_date)

    store = second_store or Store(
        "json", {"path": workspace.path("quote_feed")}, "append"
    )
    _publish_pending_runs(history.storage, store, workspace.position("quote_feed"))
    return history.read()


def _read_pages(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "scraped_pages").filter(F.col("kind") == kind)


def _publish_pending_runs(
    history: VersionedTable, store: Store, cursor_path: str
) -> None:
    """Publish all runs appended since the last completed publish, including by interrupted jobs.

    If the previous publish did not complete, rows already written to the store are skipped.
    """
    started = Cursor(history.spark, f"{cursor_path}-begun")
    committed = Cursor(history.spark, cursor_path)
    if pending_runs := [run for run in history.parts if run > (committed.load() or "")]:
        df = history.read(pending_runs)
        if started.load() != committed.load():
            # The store does not exist until something has been written to it.
            with suppress(AnalysisException):
                df = checkpoint(df.subtract(store.read(history.spark, df.schema)))
        started.save(max(pending_runs))
        store.publish(df)
        committed.save(max(pending_runs))
