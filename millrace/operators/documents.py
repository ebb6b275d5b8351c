"""Strict JSON decoding with per-field type checking.

Spark's parsers accept single quotes and ignore trailing content, and one field with an unexpected
type can null out other fields. Here, the input is valid only if it is exactly one standard JSON
object, and a type mismatch nulls only the affected field. For duplicate keys at any depth, the
last value is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from millrace.functions.strings import parse_digits
from millrace.operators.shaping import with_column_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # By default, a 20-million-character string or a 1,000-digit number invalidates the document.
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": "100000",
}
_SENTINEL_FIELD = "_seal"
# Spark rejects variants larger than this.
_MAX_VARIANT_BYTES = 128 * 2**20


def decode_objects(
    df: DataFrame,
    json_col: str,
    schema: str,
    output_col: str = "document",
    quoted_integers: bool = False,
) -> DataFrame:
    """Add a struct with the fields in ``schema``, or null if the input is not a JSON object.

    Top-level strings and numbers must have the matching JSON type, except that ``quoted_integers``
    also accepts digit strings as integers. Values nested in arrays and objects are cast where
    possible.
    """
    fields = StructType.fromDDL(schema)
    parsed = _parse_json_strict(
        df,
        json_col,
        _to_variant_schema(fields).add(_SENTINEL_FIELD, StringType()),
        output_col,
    )
    return with_column_evaluated_once(
        parsed, output_col, _cast_fields(F.col(output_col), fields, quoted_integers)
    )


def decode_elements(
    df: DataFrame, json_col: str, schema: str, quoted_integers: bool = False
) -> DataFrame:
    """Explode each JSON array into one row per element and decode the elements independently.

    ``element_no`` is zero-based. Objects are decoded into ``document``, as in ``decode_objects``.
    Other elements keep their JSON in ``raw``, with ``reason`` set to ``null_element`` or
    ``not_object``. Input that is not exactly one array yields a single row with a null
    ``element_no``. Its reason is ``not_array`` if it does not start with ``[``, and otherwise
    comes from ``decode_failure_reason``.
    """
    fields = StructType.fromDDL(schema)
    elements = F.col("_elements")
    parsed = _parse_json_strict(df, json_col, ArrayType(VariantType()), "_elements")
    parse_error = F.when(
        F.col(json_col).rlike(r"\A\s*\["), decode_failure_reason(json_col)
    ).otherwise("not_array")
    with_reason = parsed.withColumn(
        "reason", F.when(elements.isNull(), parse_error)
    ).drop(json_col)
    exploded = with_reason.filter(elements.isNull() | (F.size(elements) > 0)).select(
        *with_reason.drop("_elements").columns,
        F.posexplode_outer(elements).alias("element_no", "raw"),
    )
    decoded = with_column_evaluated_once(
        exploded, "document", F.col("raw").try_cast(_to_variant_schema(fields))
    )
    is_null = F.isnull("raw") | F.is_variant_null("raw")
    element_error = F.when(is_null, "null_element").when(
        F.isnull("document"), "not_object"
    )
    return decoded.withColumns(
        {
            "reason": F.coalesce("reason", element_error),
            "raw": F.when(F.isnull("document"), F.to_json("raw")),
            "document": _cast_fields(F.col("document"), fields, quoted_integers),
        }
    )


def decode_members(
    df: DataFrame, json_col: str, output_col: str = "members"
) -> DataFrame:
    """Add the top-level fields as a string-to-string map, or null if the input is not an object.

    No schema is required: values other than strings and nulls are serialized as JSON.
    """
    # Parsing directly to strings would convert numbers via double and could lose precision.
    parsed = _parse_json_strict(
        df, json_col, MapType(StringType(), VariantType()), output_col
    )
    return parsed.withColumn(
        output_col,
        F.transform_values(output_col, lambda _, value: value.cast("string")),
    )


def decode_failure_reason(json_col: str) -> Column:
    """Classify a decode failure as ``invalid``, or ``too_large`` for the parser to validate."""
    return F.when(F.octet_length(json_col) > _MAX_VARIANT_BYTES, "too_large").otherwise(
        "invalid"
    )


def _to_variant_schema(fields: StructType) -> StructType:
    return StructType([StructField(name, VariantType()) for name in fields.names])


def _cast_fields(
    variant_struct: Column, fields: StructType, quoted_integers: bool
) -> Column:
    typed_fields = [
        _cast_variant(
            variant_struct[field.name], field.dataType, quoted_integers
        ).alias(field.name)
        for field in fields
    ]
    return F.when(variant_struct.isNotNull(), F.struct(*typed_fields))


def _cast_variant(
    variant: Column, data_type: DataType, quoted_integers: bool
) -> Column:
    """Cast a variant to ``data_type`` by the ``decode_objects`` rules; return null on mismatch."""
    if isinstance(data_type, (StringType, BooleanType)):
        same_type = F.schema_of_variant(variant) == data_type.simpleString().upper()
        return F.when(same_type, variant.try_cast(data_type))
    if isinstance(data_type, NumericType):
        number = F.to_json(variant).try_cast(data_type)
        if quoted_integers and isinstance(data_type, IntegralType):
            quoted_number = parse_digits(
                variant.try_cast("string"), data_type.simpleString()
            )
            return F.coalesce(number, quoted_number)
        return number
    return variant.try_cast(data_type)


def _parse_json_strict(
    df: DataFrame, json_col: str, data_type: DataType, output_col: str
) -> DataFrame:
    """Parse ``[input, sentinel]`` to verify that the input is exactly one complete JSON value.

    Only then is the sentinel parsed as the second element. The sentinel is a hash of the input,
    so the input cannot contain it.
    """
    # This setting is only available session-wide, and Spark reads it at execution time.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(json_col).cast("string")
    if isinstance(data_type, ArrayType):
        opening = ',["'
        closing = '"]]'
        parsed_sentinel = F.get(F.get(output_col, 1), 0)
    else:
        opening = f',{{"{_SENTINEL_FIELD}":"'
        closing = '"}]'
        parsed_sentinel = F.get(output_col, 1)[_SENTINEL_FIELD]
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(opening), sentinel, F.lit(closing)
    )
    parsed = with_column_evaluated_once(
        df,
        output_col,
        F.from_json(wrapped_json, ArrayType(data_type), _STRICT_JSON_OPTIONS),
    )
    return parsed.withColumn(
        output_col,
        F.when(parsed_sentinel.cast("string") == sentinel, F.get(output_col, 0)),
    )
