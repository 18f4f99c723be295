"""Ingest the customs broker's import files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from recoup.functions.text import is_blank
from recoup.runtime.scratch import materialized
from recoup.sources.delimited import reader_options
from recoup.sources.schemas import BIGINT, TABLES, TEXT, extend_schema
from recoup.sources.stored import Warehouse
from recoup.streaming.job import (
    FILES_PER_BATCH,
    StreamJob,
    build_batch_metadata,
    is_batch_committed,
)

# A ten-digit tariff code in the dotted format used by customs.
TARIFF_CODE_PATTERN = r"\A[0-9]{4}\.[0-9]{2}\.[0-9]{4}\z"

_LINE_SCHEMA = TABLES["import_lines"]
_ACCEPTED_SCHEMA = extend_schema(_LINE_SCHEMA, copies=BIGINT)
_QUARANTINE_SCHEMA = extend_schema(_ACCEPTED_SCHEMA, problem=TEXT, unreadable_text=TEXT)


def read_import_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream import lines from the CSV files in ``input_dir``.

    The raw text of records that don't match the schema is preserved in ``unreadable_text``.
    """
    reader = spark.readStream.schema(extend_schema(_LINE_SCHEMA, unreadable_text=TEXT))
    return reader.options(
        **reader_options(),
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="unreadable_text",
        maxFilesPerTrigger=files_per_batch,
    ).csv(input_dir)


def line_validation_error() -> Column:
    """Return the first error that makes an import line unusable for a claim, or null if valid."""
    return (
        when(col("unreadable_text").isNotNull(), "unreadable")
        .when(is_blank("entry_no"), "no_entry")
        .when(is_blank("stylecode"), "no_style")
        .when(isnull("import_date"), "no_date")
        .when(
            isnull("hs_code") | ~col("hs_code").rlike(TARIFF_CODE_PATTERN), "bad_tariff"
        )
        .when(isnull("adv_rate") | (col("adv_rate") < 0), "bad_rate")
    )


class ImportIngestion(StreamJob):
    """Route each import line to the accepted or quarantine table, reading each file once."""

    name = "import_intake"
    reads = "import_lines"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.accepted = warehouse.table("import_lines_accepted")
        self.accepted.create(_ACCEPTED_SCHEMA)
        self.quarantine = warehouse.table("import_lines_quarantine")
        self.quarantine.create(_QUARANTINE_SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("problem", line_validation_error())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*batch_df.columns).agg(count("*").alias("copies"))
        is_valid = isnull("problem")
        with materialized(counts_df) as lines_df:
            for table, condition in (
                (self.accepted, is_valid),
                (self.quarantine, ~is_valid),
            ):
                if not is_batch_committed(table, batch_id):
                    table.append(
                        lines_df.where(condition), build_batch_metadata(batch_id)
                    )

    def result(self) -> DataFrame:
        """Return each distinct ingested line with its ``copies`` count and ``problem``, if any."""
        lines_df = self.quarantine.read().unionByName(
            self.accepted.read(), allowMissingColumns=True
        )
        counts_df = lines_df.groupBy(*_LINE_SCHEMA.names, "problem").agg(
            F.sum("copies").alias("copies")
        )
        return counts_df.select(*_ACCEPTED_SCHEMA.names, "problem")
