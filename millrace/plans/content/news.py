"""Transform a news site's raw API responses into posts and comments tables."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.execution import cached
from millrace.functions.dates import parse_iso_time
from millrace.functions.markup import html_to_text, html_to_texts, strip_tags
from millrace.functions.strings import word_count
from millrace.operators.documents import decode_objects, decode_failure_reason
from millrace.operators.shaping import explode_groupings
from millrace.sources.delimited import read_csv, write_csv
from millrace.sources.parquet import read_table, write_parquet
from millrace.workspace import Workspace

logger = logging.getLogger(__name__)

POST_SCHEMA = """
    title string, date_gmt string, modified_gmt string, content string,
    author struct<display_name: string>,
    featured_image struct<source: string>,
    seo struct<title: string, description: string>,
    sponsor struct<name: string>,
    comments struct<comments: array<struct<content: string>>>"""
POST_LISTS_SCHEMA = """
    categories array<struct<id: bigint, name: string>>,
    tags array<struct<id: bigint, name: string>>,
    companies array<struct<id: bigint, name: string>>,
    vsitems array<string>,
    external_scripts array<string>"""
COMMENT_PAGE_SCHEMA = """
    total bigint, per_page int, current_page int,
    comments array<struct<id: bigint, content: string>>"""


def posts_clean_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and load posts: strip markup, count words, parse dates and flatten nested fields."""
    return _load(
        Workspace(spark, output_dir), data_dir, "posts", POST_SCHEMA, clean_posts
    )


def comments_clean_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one plain-text row per comment, dropping comments with a null ID or content."""
    return _load(
        Workspace(spark, output_dir),
        data_dir,
        "comments",
        COMMENT_PAGE_SCHEMA,
        clean_comments,
    )


def post_children(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode each post's five array fields into child rows, stored alongside the cleaned posts.

    A post without companies, comparison items or scripts gets one placeholder row for that array,
    so an inner join to it does not drop the post.
    """
    array_cols = {
        "categories": F.col("categories"),
        "tags": F.col("tags"),
        "companies": _fill_empty_array(F.col("companies")),
        "vsitems": _fill_empty_array(
            F.transform("vsitems", lambda item: _item_with_null_id(strip_tags(item)))
        ),
        "external_scripts": _fill_empty_array(
            F.transform("external_scripts", _item_with_null_id)
        ),
    }
    posts = _extract_documents(
        decode_objects(
            _read_responses(spark, data_dir, "posts"), "body", POST_LISTS_SCHEMA
        )
    )
    items_df = explode_groupings(posts, array_cols, "list_name", "items").select(
        "*", F.posexplode("items").alias("item_no", "item")
    )
    children_df = items_df.select(
        "response_id",
        "list_name",
        "item_no",
        "post_id",
        F.col("item.id").alias("child_id"),
        F.col("item.name").alias("child_value"),
    )
    return Workspace(spark, output_dir).store("posts/children", children_df)


def clean_posts(posts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Transform posts to the serving schema, with the lineage columns in ``keep`` first."""
    comments = F.coalesce("comments.comments.content", F.array().cast("array<string>"))
    return posts.withColumn("content", strip_tags("content")).select(
        *keep,
        "post_id",
        "title",
        parse_iso_time("date_gmt").alias("date_gmt"),
        parse_iso_time("modified_gmt").alias("modified_gmt"),
        "content",
        word_count("content").alias("word_count"),
        F.col("author.display_name").alias("author"),
        F.col("featured_image.source").alias("featured_image"),
        F.col("seo.title").alias("seo_title"),
        F.col("seo.description").alias("seo_description"),
        F.coalesce("sponsor.name", F.lit("")).alias("sponsor"),
        html_to_texts(comments).alias("comments"),
    )


def clean_comments(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode pages into plain-text comments, with the page columns in ``keep`` first.

    Comments with a null ID or content are dropped.
    """
    comments_df = pages.select(
        "*", F.posexplode("comments").alias("item_no", "comment")
    )
    return comments_df.filter(
        F.isnotnull("comment.id") & F.isnotnull("comment.content")
    ).select(
        *keep,
        "item_no",
        "post_id",
        F.col("comment.id").alias("comment_id"),
        F.col("total").alias("thread_total"),
        html_to_text("comment.content").alias("clean_comment"),
    )


def stage_as_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the CSV files at ``path``, serializing arrays as JSON, and read them back."""
    array_types = {
        f.name: f.dataType for f in df.schema if isinstance(f.dataType, ArrayType)
    }
    serialized_df = df.withColumns({name: F.to_json(name) for name in array_types})
    write_csv(serialized_df, path, partition_by=partition_by)
    staged_df = read_csv(df.sparkSession, path, serialized_df.schema)
    return staged_df.withColumns(
        {name: F.from_json(name, dtype) for name, dtype in array_types.items()}
    )


def _load(
    workspace: Workspace,
    data_dir: str,
    endpoint: str,
    schema: str,
    clean_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Load an endpoint through its ``raw``, ``quarantine``, ``staged`` and ``serving`` layers."""
    responses_df = _read_responses(workspace.spark, data_dir, endpoint)
    raw_df = workspace.store(f"{endpoint}/raw", responses_df, ["fetched_on"])
    decoded_df = decode_objects(raw_df, "body", schema, quoted_integers=True)
    is_invalid = F.isnull("document")
    with cached(
        decoded_df.withColumn("body", F.when(is_invalid, F.col("body")))
    ) as decoded_df:
        invalid_df = decoded_df.filter(is_invalid).withColumn(
            "reason", decode_failure_reason("body")
        )
        write_parquet(
            invalid_df.drop("document"), workspace.path(endpoint, "quarantine")
        )
        cleaned_df = clean_fn(
            _extract_documents(decoded_df), ["fetched_on", "response_id"]
        )
        staged_df = stage_as_csv(
            cleaned_df, workspace.path(endpoint, "staged"), ["fetched_on"]
        )
    serving_df = workspace.reload(f"{endpoint}/serving", staged_df.drop("fetched_on"))
    logger.info("the table of %s now has %d rows", endpoint, serving_df.count())
    return serving_df


def _read_responses(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses").filter(
        F.col("endpoint") == endpoint
    )


def _extract_documents(decoded_df: DataFrame) -> DataFrame:
    valid_df = decoded_df.filter(F.isnotnull("document"))
    return valid_df.select("response_id", "post_id", "fetched_on", "document.*")


def _item_with_null_id(text: Column) -> Column:
    return F.struct(F.lit(None).cast("bigint").alias("id"), text.alias("name"))


def _fill_empty_array(items: Column) -> Column:
    return F.when(F.size(items) > 0, items).otherwise(
        F.array(_item_with_null_id(F.lit("")))
    )
