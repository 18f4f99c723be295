"""Shared streaming utilities: file sources, query startup and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from recoup.sources.schemas import TABLES
from recoup.sources.stored import CommitMetadata, StoredTable, Warehouse

# Prevents the first micro-batch after a long pause from reading the entire backlog.
FILES_PER_BATCH = 1000

# One sentinel per data type, chosen so that it never occurs in source data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'missing column 5f0c9d7e41b2'",
    "integer": "-2147480317",
    "long": "-9223372036854770317",
    "double": "-1.7031e307",
    "decimal": "-9999999999990317.31",
    "date": "DATE '1600-03-17'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1600-03-17 03:17:31.170317'",
}
_FILE_PATH_COLUMN = "_metadata.file_path"

# Replaces the sentinel defaults in the column metadata so stored tables don't inherit them.
_CHECKED_METADATA = {"checked": True}


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files in ``input_dir`` using the schema of ``table``.

    By default Spark reads a column missing from a file as null, which would silently lose rows.
    Here it is read as a sentinel value instead, which fails the batch before anything is written.
    """
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.typeName()]
        for field in TABLES[table]
    }
    schema = StructType()
    for field in TABLES[table]:
        schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    column_checks = [
        when(col(name) == expr(sentinel), name) for name, sentinel in sentinels.items()
    ]
    missing_col = coalesce(*column_checks)
    error_msg = concat(
        lit(f"table {table}: "),
        missing_col,
        lit(" is missing from "),
        _FILE_PATH_COLUMN,
    )
    validated_df = reader.parquet(input_dir).where(
        isnull(assert_true(isnull(missing_col), error_msg))
    )
    row_struct = struct(
        *[col(name).alias(name, metadata=_CHECKED_METADATA) for name in sentinels]
    )
    # The generator stops the optimizer from merging downstream filters into the validation check.
    return validated_df.select(inline(array(row_struct)))


def build_batch_metadata(batch_id: int) -> CommitMetadata:
    """Build the commit metadata that records which batch wrote to a table."""
    return {"batch": batch_id}


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is already committed. Spark can replay the last one on restart."""
    return table.marks().get("batch", -1) >= batch_id


class StreamJob(ABC):
    """Base class for jobs that stream the source table named by ``reads`` into a warehouse."""

    name: str
    reads: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``) or available-now."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(df)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                self.warehouse.location(f"checkpoints/{self.name}"),
            )
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def run(self, df: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate and return the result."""
        self.start(df, interval).awaitTermination()
        return self.result()


class AggregateJob(StreamJob):
    """A streaming aggregation that upserts each micro-batch's updated rows into one table."""

    keys: tuple[str, ...]
    output_mode = "update"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._table = warehouse.keyed_table(self.name, self.keys)

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        self._table.create(self.transform(df).schema)
        return super().start(df, interval)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self._table, batch_id):
            # Force evaluation: the aggregation state only advances when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.upsert(batch_df, build_batch_metadata(batch_id))

    def result(self) -> DataFrame:
        return self._table.read()
