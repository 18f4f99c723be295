"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# In Spark regular expressions, whitespace is the space character and U+0009 to U+000D.
WORD = r"\S+"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a composite key to distinguish rows with duplicate ids. The struct makes it null-safe."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    aliased = [column.alias(name) for name, column in temp_columns.items()]
    return df.select(struct("*").alias("row"), *aliased)


def unpack_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``pack_columns`` and add ``results``, replacing any columns with the same names."""
    row = col("row")
    for name, column in results.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def unpack_with_struct(df: DataFrame, results: Column) -> DataFrame:
    """Call ``unpack_columns`` with the fields of the ``results`` struct, evaluating it only once."""
    df = df.select("row", results.alias("results"))
    names = df.schema["results"].dataType.names
    return unpack_columns(df, **{name: col("results")[name] for name in names})
