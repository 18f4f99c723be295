"""Write source tables for tests, from explicit rows or by adding key skew to existing tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from recoup.sources.schemas import TABLES

_FILES_PER_SKEWED_TABLE = 12

# Take hot key values from the first row matching these filters, so the jobs don't filter them out.
_DATE_IN_QUARTER = datetime(2023, 10, 15)
_RELEVANT_ROW_FILTERS = {
    "shipped_units": (pc.field("rdate") > _DATE_IN_QUARTER)
    & (pc.field("shippingcountry") == "Australia")
    & (pc.field("sstatus") == "shipped"),
    "shipments": pc.field("orderdate") > _DATE_IN_QUARTER,
    "order_reviews": (pc.field("orderdate") > _DATE_IN_QUARTER)
    & (pc.field("cancelcategory") == "Shipped"),
    "order_log": pc.field("feed") == "score_new",
    "chargebacks": pc.field("receivedate") > _DATE_IN_QUARTER,
    "inventory_items": pc.field("receivedate") > _DATE_IN_QUARTER,
    "import_lines": pc.field("import_date") > _DATE_IN_QUARTER,
    "claim_history": (pc.field("exportdate") > _DATE_IN_QUARTER)
    & (pc.field("book") == "filed"),
}


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Sequence
) -> DataFrame:
    """Create a DataFrame from tuples or dicts.

    Missing columns are null; dates and decimals may be strings.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write source rows to Parquet. Missing columns are null; dates and decimals may be strings."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLES[table_name], rows), path)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every source table to ``folder``, leaving unspecified tables empty."""
    assert tables.keys() <= TABLES.keys()
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def write_skewed_tables(
    folder: Path, data_dir: str, skew_cols: Mapping[str, Sequence[str]]
) -> str:
    """Copy the source tables, setting each of their ``skew_cols`` to one value in a third of rows."""
    for name in TABLES:
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        indices = np.arange(len(table))
        indexed = table.append_column("number", pa.array(indices))
        hot_index = indexed.filter(_RELEVANT_ROW_FILTERS.get(name, pc.scalar(True)))[
            "number"
        ][0].as_py()
        # Rows with the same log_id must remain exact duplicates.
        skew_mask = (
            table["log_id"].to_numpy() if name == "order_log" else indices
        ) % 3 == 0
        for column in skew_cols.get(name, ()):
            values = table[column].take(np.where(skew_mask, hot_index, indices))
            table = table.set_column(table.column_names.index(column), column, values)
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for i, part_indices in enumerate(
            np.array_split(indices, _FILES_PER_SKEWED_TABLE)
        ):
            pq.write_table(table.take(part_indices), table_dir / f"part-{i}.parquet")
    return str(folder)


def _to_arrow_table(schema: StructType, rows: Sequence[dict]) -> pa.Table:
    types = {field.name: field.dataType for field in schema}
    typed_rows = [
        {name: _cast_value(value, types[name]) for name, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def _cast_value(value: object, data_type: DataType) -> object:
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    return value
