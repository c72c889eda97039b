"""Identify documents by content hash, and pass input columns through operators without name collisions."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_digest() -> Column:
    """Return a 128-bit hash of the ``text`` column. Null and empty text hash to the same value."""
    return F.substring(
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16
    ).alias("digest")


def digest_of(encoded: bytes) -> bytes:
    """Compute the same hash as ``text_digest`` for UTF-8 encoded text."""
    return hashlib.sha256(encoded).digest()[:16]


def pack_documents(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``document`` struct and append the given columns."""
    return docs.select(F.struct("*").alias("document"), *columns)


def unpack_documents(packed_docs: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the ``document`` struct into top-level columns, adding or replacing those in ``updates``."""
    temp_names = {name: uuid.uuid4().hex for name in updates}
    flattened = packed_docs.select(
        "document.*", *(expr.alias(temp_names[name]) for name, expr in updates.items())
    )
    return flattened.withColumns(
        {name: F.col(alias) for name, alias in temp_names.items()}
    ).drop(*temp_names.values())
