"""Load image datasets into tables and transform their decoded pixels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import checkpoint_with_metrics
from millrace.functions.images import binarize
from millrace.operators.file_mirror import FileMirror
from millrace.sources.blobs import list_labelled_files, read_blobs
from millrace.workspace import Workspace


def blob_table_load(
    spark: SparkSession, folder: str, output_dir: str | None = None, pattern: str = "*"
) -> DataFrame:
    """Reload a table of file names and binary content, and return each file's size and hash."""
    blobs = Workspace(spark, output_dir).reload(
        "blobs", read_blobs(spark, folder, pattern)
    )
    return blobs.select(
        "file_name",
        F.length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
    )


def blob_table_sync(
    spark: SparkSession, root: str, output_dir: str, pattern: str = "*"
) -> DataFrame:
    """Sync a table of binary files with a directory tree, reading only new and changed files.

    Returns every path ever loaded, with its latest change (``added``, ``changed`` or ``removed``),
    the run that recorded it, and its size and hash. Use ``FileMirror.files`` to read the contents.
    """
    mirror = FileMirror(spark, Workspace(spark, output_dir).path("mirrored_files"))
    mirror.sync(root, pattern)
    size = F.col("size").alias("size_bytes")
    return mirror.index().select("path", "change", "run_no", size, "content_sha256")


def labelled_file_index(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Index a ``split/label/file`` directory tree, adding the file count per split and class."""
    files = list_labelled_files(spark, root)
    join_keys = ["split_name", "category"]
    counts = checkpoint_with_metrics(
        files.groupBy(join_keys).agg(F.count("*").alias("class_files"))
    )
    joined_df = files.join(counts.for_join(), join_keys)
    index_df = joined_df.select(
        F.col("path").alias("image_path"), *join_keys, "class_files"
    )
    return Workspace(spark, output_dir).store("file_index", index_df)


def image_binarize(
    images: DataFrame, output_dir: str | None = None, threshold: int = 127
) -> DataFrame:
    """Binarize the greyscale values in ``pixels`` at ``threshold`` and write the images."""
    binarized_df = images.withColumn("pixels", binarize("pixels", threshold))
    return Workspace(images.sparkSession, output_dir).store(
        "binary_images", binarized_df
    )
