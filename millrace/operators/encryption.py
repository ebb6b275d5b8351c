"""Column-level authenticated encryption with AES-GCM.

Every value gets a random nonce, so identical plaintexts produce different ciphertexts.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_SIZES = (16, 24, 32)


def generate_key() -> bytes:
    """Generate a random 256-bit key. The caller is responsible for storing it."""
    return secrets.token_bytes(32)


def encrypt(df: DataFrame, columns: Sequence[str], key: bytes) -> DataFrame:
    """Replace string or binary columns with their ciphertext. Nulls are preserved."""
    key_expr = _key_as_subquery(df, key)
    return df.withColumns(
        {name: F.aes_encrypt(name, key_expr, F.lit("GCM")) for name in columns}
    )


def decrypt(
    df: DataFrame, columns: Sequence[str], key: bytes, data_type: str = "string"
) -> DataFrame:
    """Reverse ``encrypt``. Values tampered with or encrypted with another key become null."""
    key_expr = _key_as_subquery(df, key)
    return df.withColumns(
        {
            name: F.try_aes_decrypt(name, key_expr, F.lit("GCM")).cast(data_type)
            for name in columns
        }
    )


def _key_as_subquery(df: DataFrame, key: bytes) -> Column:
    """Return the key as a scalar subquery, since a literal would leak into logged query plans."""
    if len(key) not in _KEY_SIZES:
        raise ValueError(f"a key has 16, 24 or 32 bytes, not {len(key)}")
    return df.sparkSession.sql("VALUES (?)", args=[key]).scalar()
