"""Dropping and filling missing values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import real_number
from millrace.operators.quantiles import column_quantiles


@dataclass(frozen=True)
class DropMissing:
    """Keep rows with ``at_least`` non-missing values in ``columns``. All are required by default."""

    columns: Sequence[str]
    at_least: int | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.dropna(thresh=self.at_least, subset=list(self.columns))


@dataclass(frozen=True)
class FillMissing:
    """Replace nulls in each named column with a constant."""

    values: Mapping[str, bool | int | float | str]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.fillna(dict(self.values))


def impute_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``NAME_imputed`` for each column, replacing null and NaN with the exact median.

    The median is always an observed value (the lower middle value for an even count), so it fits
    the column's data type.
    """
    medians = column_quantiles(rows, columns, {"median": 0.5}, interpolate=False)
    imputed_cols = {}
    for column in columns:
        median = F.lit(medians[column].median).cast(rows.schema[column].dataType)
        is_missing = real_number(column).isNull()
        imputed_cols[f"{column}_imputed"] = F.when(is_missing, median).otherwise(
            F.col(column)
        )
    return rows.withColumns(imputed_cols)
