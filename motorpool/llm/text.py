"""Column expressions for document text. Null text is treated as empty throughout."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace only, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_as_utf8() -> Column:
    return text_or_empty().cast("binary")


def words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is several times faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def identity_type(*extra_cols: str) -> str:
    fields = [
        "doc_id: bigint",
        *(f"{name}: string" for name in extra_cols),
        "text_hash: bigint",
    ]
    return f"struct<{', '.join(fields)}>"


def identity(*extra_cols: str) -> Column:
    """Build a non-null document join key that distinguishes rows sharing an id.

    The key has exactly the type it is read back with, since a cast in the join would add a shuffle.
    """
    key = F.struct("doc_id", *extra_cols, F.xxhash64("text"))
    return key.cast(identity_type(*extra_cols)).alias("identity")


def pack_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's :func:`identity`, with all its columns nested in a ``row`` struct."""
    return docs.select(identity(*extra_cols), F.struct("*").alias("row"))
