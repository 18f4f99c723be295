"""Round-trip tests for the broker's delimited format, read by Spark and the csv module."""

from __future__ import annotations

import csv

import pytest
from pyspark.errors import AnalysisException

from recoup.sources.delimited import read_delimited, write_delimited
from tests.support.comparing import to_multiset
from tests.support.tables import create_df

# Synthetic edge cases for CSV quoting, escaping and encoding.
TEXTS = [
    *(
        None,
        "",
        " ",
        "  padded\t",
        "null",
        "\\N",
        "#note",
        "crème 🙂",
        "\ufeffmark",
        "x" * 50_000,
    ),
    *(
        "a,b",
        ",",
        '"',
        '""',
        '"quoted"',
        '22" drop',
        '",\n"',
        "back\\slash\\",
        '\\"',
        "nul\0byte",
    ),
    *("two\nlines", "\n", "\n\n", "dos\r\nlines", "mac\rlines", "ends\r"),
]


@pytest.fixture
def written(spark, tmp_path):
    df = create_df(
        spark, "first string, n int, last string", [(t, 1, t) for t in TEXTS]
    ).coalesce(1)
    write_delimited(df, str(tmp_path / "out"))
    return df, tmp_path / "out"


def test_spark_round_trip_preserves_values(spark, written):
    df, output_dir = written
    assert to_multiset(
        read_delimited(spark, str(output_dir), df.schema)
    ) == to_multiset(df)


def test_python_csv_reader_parses_same_values(written):
    with next(written[1].glob("part-*")).open(newline="", encoding="utf-8") as file:
        rows = list(csv.reader(file, strict=True))
    assert rows == [
        ["first", "n", "last"],
        *[[text or "", "1", text or ""] for text in TEXTS],
    ]


def test_write_fails_if_output_directory_exists(written):
    df, output_dir = written
    with pytest.raises(AnalysisException, match="already exists"):
        write_delimited(df, str(output_dir))
