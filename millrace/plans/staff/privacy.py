"""Column-level encryption of employee national ID numbers in stored tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.encryption import decrypt, encrypt
from millrace.plans.staff.extracts import read_extracts
from millrace.workspace import Workspace

_NATIONAL_ID_COLUMN = "nationalidnumber"


def protect_id_numbers(
    spark: SparkSession, data_dir: str, key: bytes, output_dir: str | None = None
) -> DataFrame:
    """Store the extracts with the national ID number replaced by a ``ciphertext`` column.

    Neither the plaintext nor the key is written or logged anywhere.
    """
    encrypted = encrypt(read_extracts(spark, data_dir), [_NATIONAL_ID_COLUMN], key)
    renamed = encrypted.withColumnRenamed(_NATIONAL_ID_COLUMN, "ciphertext")
    return Workspace(spark, output_dir).store("protected_employees", renamed)


def decrypt_id_numbers(
    df: DataFrame, key: bytes, output_column: str = _NATIONAL_ID_COLUMN
) -> DataFrame:
    """Decrypt ID numbers into ``output_column``; a wrong key or tampered ciphertext yields null."""
    return decrypt(df.withColumn(output_column, df["ciphertext"]), [output_column], key)
