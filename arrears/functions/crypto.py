"""Decryption of the personal fields of sent messages.

Fields are base64 text of AES ciphertext over UTF-8. Decoding runs as Spark
expressions on the executors; any value that is not base64, has a bad length
or padding, or is not UTF-8 becomes NULL instead of failing the job. Jobs read
the key from a one-row table by a scalar subquery, so plans and Spark's event
log name a column, never the key.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from arrears.settings import private_folder

_KEY_TABLES: dict[tuple[str, bytes], str] = {}


def hidden_key(spark: SparkSession, key: bytes) -> Column:
    """The key as a scalar subquery over a one-row file in the shared folder.

    The file is written once per application, only its owner can read it, and it goes when the application ends.
    """
    at = (spark.sparkContext.applicationId, key)
    if at not in _KEY_TABLES:
        path = private_folder(spark, "message-key")
        spark.createDataFrame([(bytearray(key),)], "k binary").write.mode("append").parquet(path)
        _KEY_TABLES[at] = path
    return spark.read.schema("k binary").parquet(_KEY_TABLES[at]).scalar()


def _key(key: bytes | Column) -> Column:
    return key if isinstance(key, Column) else F.lit(key)


def decrypt_text(col, key: bytes | Column, mode: str = "ECB", padding: str = "PKCS") -> Column:
    """base64 -> AES -> UTF-8; NULL for anything that does not decode cleanly."""
    c = F.col(col) if isinstance(col, str) else col
    raw = F.try_to_binary(c, F.lit("base64"))
    plain = F.try_aes_decrypt(raw, _key(key), F.lit(mode), F.lit(padding))
    return F.try_validate_utf8(plain.cast("string"))


def encrypt_text(col, key: bytes | Column, mode: str = "ECB", padding: str = "PKCS") -> Column:
    """The inverse of :func:`decrypt_text`, for producing compatible ciphertext."""
    c = F.col(col) if isinstance(col, str) else col
    return F.base64(F.aes_encrypt(c.cast("binary"), _key(key), F.lit(mode), F.lit(padding)))
