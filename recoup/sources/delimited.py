"""Read and write the CSV format exchanged with the customs broker.

Files are UTF-8 with a header. Writes use LF line endings; reads detect the line ending from the
header. Strings are quoted where needed, with embedded quotes doubled. An empty field is null and
a quoted empty field is an empty string. Whitespace is not trimmed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def reader_options() -> dict[str, str]:
    """Return the CSV options for batch and streaming reads."""
    return {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        # Spark reads any string equal to nullValue as null, and the default is the empty string.
        # A random sentinel that won't occur in the data keeps empty strings distinct from nulls.
        "nullValue": uuid.uuid4().hex,
    }


def write_delimited(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition, named in partition order. ``path`` must not exist."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files using ``schema``, failing on a header mismatch or malformed record."""
    return (
        spark.read.schema(schema).options(**reader_options(), mode="FAILFAST").csv(path)
    )
