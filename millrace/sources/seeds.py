"""Read seed CSV files, inferring the schema from a full scan of their values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from millrace.functions.columns import named
from millrace.sources.delimited import read_csv

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
# Type categories in order of precedence, each with a regex to match and a type to cast to.
_TYPE_CATEGORIES = {
    "number": (r"[+-]?(\d++(\.\d++)?|\.\d++)([eE][+-]?\d++)?", "double"),
    "date": (_DATE_PATTERN, "date"),
    "datetime": (_DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", "timestamp_ntz"),
    "boolean": (r"(?i)true|false", "boolean"),
}
_NUMBER_CATEGORY_INDEX = list(_TYPE_CATEGORIES).index("number")
_BIGINT_DIGITS = 18
_DECIMAL_DIGITS = 38
# Numbers within these precision and exponent limits remain distinct when cast to double.
_DOUBLE_DIGITS, _DOUBLE_EXPONENT = 15, 290
# Sentinel type for numbers that no numeric type can represent. They are stored as strings.
_LONG_NUMBER = "long number"


def read_seed(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Read CSV files as a typed DataFrame. ``column_types`` overrides the inferred types.

    Empty fields and the case-insensitive literal ``null`` become null. A byte-order mark is
    stripped. Numbers that would lose precision in every numeric type remain strings. See
    ``read_csv`` for ``splittable``.
    """
    raw_df = read_csv(spark, path, empty_is_null=True, splittable=splittable)
    cleaned_df = raw_df.select(
        [
            F.when(~_is_null_literal(named(name)), named(name)).alias(
                name.lstrip("\ufeff")
            )
            for name in raw_df.columns
        ]
    )
    overrides = dict(column_types or {})
    if unknown_columns := sorted(overrides.keys() - set(cleaned_df.columns)):
        raise ValueError(f"the seed has no columns {unknown_columns}")
    resolved_types = _infer_types(cleaned_df.drop(*overrides)) | overrides
    return cleaned_df.select(
        [_cast_column(name, resolved_types[name]) for name in cleaned_df.columns]
    )


def get_type_category(field: StructField) -> str:
    """Return the type category reported for a seed column."""
    if isinstance(field.dataType, NumericType) or _LONG_NUMBER in field.metadata:
        return "number"
    category_by_type = {
        data_type: category for category, (_, data_type) in _TYPE_CATEGORIES.items()
    }
    return category_by_type.get(field.dataType.simpleString(), "text")


def _infer_types(df: DataFrame) -> dict[str, str]:
    """Infer each string column's type, trying number, date, datetime, boolean and text in order.

    Inference takes a single pass over all rows. Numbers get a sufficiently wide exact type where
    possible, and all-null columns default to ``bigint``.
    """
    if not df.columns:
        return {}
    values_df = df.select(
        F.posexplode(F.array(*map(named, df.columns))).alias("at", "text")
    )
    classified_df = values_df.dropna().withColumn(
        "kind", _infer_category_index(F.col("text"))
    )
    stats_df = classified_df.groupBy("at").agg(
        *_type_inference_aggregates(F.col("text"))
    )
    inferred_types = {
        df.columns[row.at]: _common_type(row) for row in stats_df.collect()
    }
    return dict.fromkeys(df.columns, "bigint") | inferred_types


def _cast_column(name: str, data_type: str) -> Column:
    if data_type == _LONG_NUMBER:
        return named(name).alias(name, metadata={_LONG_NUMBER: True})
    return named(name).cast(data_type).alias(name)


def _is_null_literal(text: Column) -> Column:
    return (F.octet_length(text) == len("null")) & (F.lower(text) == "null")


def _infer_category_index(text: Column) -> Column:
    """Return the index of the value's type category, or one past the last index for plain text."""
    category_matches = [
        F.when(
            text.rlike(rf"\A(?:{pattern})\z") & text.try_cast(data_type).isNotNull(),
            index,
        )
        for index, (pattern, data_type) in enumerate(_TYPE_CATEGORIES.values())
    ]
    return F.coalesce(*category_matches, F.lit(len(_TYPE_CATEGORIES)))


def _type_inference_aggregates(text: Column) -> list[Column]:
    number_parts = F.split(
        F.upper(F.when(F.col("kind") == _NUMBER_CATEGORY_INDEX, text)), "E"
    )
    mantissa = number_parts[0]
    dot_pos = F.instr(mantissa, ".")
    return [
        F.min("kind").alias("first_kind"),
        F.max("kind").alias("last_kind"),
        F.max(F.abs(F.get(number_parts, 1).cast("double"))).alias("exponent"),
        F.max(F.when(dot_pos > 0, dot_pos - 1).otherwise(F.length(mantissa))).alias(
            "digits"
        ),
        F.max(F.when(dot_pos > 0, F.length(mantissa) - dot_pos).otherwise(0)).alias(
            "scale"
        ),
    ]


def _common_type(stats: Row) -> str:
    if stats.first_kind != stats.last_kind:
        return "string"
    data_types = [*(data_type for _, data_type in _TYPE_CATEGORIES.values()), "string"]
    if stats.first_kind != _NUMBER_CATEGORY_INDEX:
        return data_types[stats.first_kind]
    precision = stats.digits + stats.scale
    if stats.exponent is not None:
        fits_double = precision <= _DOUBLE_DIGITS and stats.exponent <= _DOUBLE_EXPONENT
        return "double" if fits_double else _LONG_NUMBER
    if precision > _DECIMAL_DIGITS:
        return _LONG_NUMBER
    fits_bigint = stats.scale == 0 and precision <= _BIGINT_DIGITS
    return "bigint" if fits_bigint else f"decimal({precision},{stats.scale})"
