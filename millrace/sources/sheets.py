"""Convert spreadsheet grids to tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def promote_header(
    df: DataFrame, row_number_col: str = "row_no", cells_col: str = "cells"
) -> DataFrame:
    """Expand arrays of string cells into columns, using the lowest-numbered row as the header.

    Values remain untrimmed strings. Spreadsheets do not distinguish empty from missing, so null
    cells and missing trailing cells become ``''``. A row wider than the header fails the job.
    """
    header = df.orderBy(F.asc_nulls_last(row_number_col)).first()
    if header is None:
        raise ValueError("the sheet has no header row")
    columns = header[cells_col] or []
    if (
        not columns
        or not all(columns)
        or len({name.lower() for name in columns}) < len(columns)
    ):
        raise ValueError(
            f"header cells must be filled and differ from each other: {columns}"
        )

    error_message = F.format_string(
        "sheet row %s has more cells than the header", row_number_col
    )
    validated_cells = F.when(
        F.size(cells_col) > len(columns), F.raise_error(error_message)
    ).otherwise(F.col(cells_col))
    return df.filter(~F.col(row_number_col).eqNullSafe(header[row_number_col])).select(
        [
            F.coalesce(F.get(validated_cells, index), F.lit("")).alias(name)
            for index, name in enumerate(columns)
        ]
    )
