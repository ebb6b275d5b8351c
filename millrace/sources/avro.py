"""Read and write flat Avro records with an explicit schema."""

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace.functions.columns import all_of

# The class is part of Spark SQL, whereas the short name "avro" needs an extra package.
_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Maps Avro primitive and logical types to Spark types.
_SPARK_TYPES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp-micros": TimestampType(),
    "local-timestamp-micros": TimestampNTZType(),
}


@dataclass(frozen=True)
class RecordSchema:
    """An Avro schema given as ``.avsc`` text. A field is required unless its type includes null."""

    document: str

    @cached_property
    def fields(self) -> StructType:
        """The record's fields as a Spark schema."""
        return StructType(
            [
                _to_struct_field(avro_field)
                for avro_field in json.loads(self.document)["fields"]
            ]
        )

    def fits(self) -> Column:
        """Return a predicate checking that required fields are non-null and all values can be cast."""
        return all_of(
            F.col(field.name).try_cast(field.dataType).isNotNull()
            | (F.col(field.name).isNull() & F.lit(field.nullable))
            for field in self.fields
        )

    def write(self, rows: DataFrame, path: str) -> None:
        """Overwrite ``path`` with ``rows``, all of which must conform to the schema."""
        records = rows.select(
            [F.col(field.name).cast(field.dataType) for field in self.fields]
        )
        records.write.save(path, _FORMAT, mode="overwrite", avroSchema=self.document)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the records at ``path``, using this schema as the reader schema."""
        return spark.read.load(path, _FORMAT, self.fields, avroSchema=self.document)


def _to_struct_field(entry: dict) -> StructField:
    union_types = entry["type"] if isinstance(entry["type"], list) else [entry["type"]]
    type_names = [
        t.get("logicalType", t["type"]) if isinstance(t, dict) else t
        for t in union_types
    ]
    non_null_types = [name for name in type_names if name != "null"]
    if len(non_null_types) != 1 or non_null_types[0] not in _SPARK_TYPES:
        raise ValueError(
            f"field {entry['name']} has the unsupported type {entry['type']}"
        )
    return StructField(
        entry["name"], _SPARK_TYPES[non_null_types[0]], nullable="null" in type_names
    )
