"""Streaming jobs for shipped units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from recoup.functions.goods import export_date, format_serial
from recoup.functions.text import normalize_code
from recoup.operators.joins import enrich, flag_matches, semi_join
from recoup.plans.drawback.history import get_dispatched_units
from recoup.runtime.session import STATE_SETTINGS, apply_default_settings
from recoup.sources.catalog import Sources
from recoup.sources.schemas import BIGINT, DATE, MONEY, TEXT, build_schema
from recoup.sources.stored import Warehouse
from recoup.streaming.dated_log import DatedLog
from recoup.streaming.job import AggregateJob, StreamJob

EXPORT_SCHEMA = build_schema(
    serialnumber=TEXT,
    shipmentid=BIGINT,
    exportdate=DATE,
    destination=TEXT,
    productcode=TEXT,
    exportprice=MONEY,
)

_NUM_SALT_BUCKETS = 1024


class ExportFeed(StreamJob):
    """Append exported own-brand units to a table, deduplicating within and across batches."""

    name = "export_feed"
    reads = "shipped_units"

    def __init__(self, warehouse: Warehouse, sources: Sources) -> None:
        super().__init__(warehouse)
        self._exports = DatedLog(warehouse, self.name, EXPORT_SCHEMA, "exportdate")
        own_brands_df = sources["products"].where(col("isportfolio") == 1)
        self._own_brands = own_brands_df.select(
            normalize_code("code").alias("productcode")
        )
        foreign_countries_df = sources.lookup("country", "shippingcountry").where(
            col("us") == 0
        )
        self._destinations = foreign_countries_df.groupBy("shippingcountry").agg(
            F.min("countrycode").alias("destination")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return get_dispatched_units(df.where(col("sstatus") == "shipped")).select(
            format_serial("serial").alias("serialnumber"),
            "shipmentid",
            export_date("rdate").alias("exportdate"),
            "shippingcountry",
            "productcode",
            col("ssales").alias("exportprice"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._exports.holds(batch_id):
            return
        exports_df = enrich(batch_df, self._destinations, "shippingcountry", "inner")
        exports_df = semi_join(exports_df, self._own_brands, "productcode").select(
            *EXPORT_SCHEMA.names
        )
        self._exports.append(
            exports_df.distinct().subtract(self._exports.around(batch_df)), batch_id
        )

    def result(self) -> DataFrame:
        return self._exports.read()


class SerialState(AggregateJob):
    """Track the first shipment, first export and latest shipment for each serial number.

    All three are min/max aggregates, so arrival order and duplicates don't affect them. State is
    one small row per serial, and hot keys are partially aggregated before the shuffle.
    """

    name = "serial_state"
    reads = "shipped_units"
    keys = ("serialnumber",)

    def __init__(self, warehouse: Warehouse, sources: Sources) -> None:
        super().__init__(warehouse)
        apply_default_settings(warehouse.spark, STATE_SETTINGS)
        self._home = sources.lookup("country", "shippingcountry").where(col("us") == 1)

    def transform(self, df: DataFrame) -> DataFrame:
        # Salt the join: most units ship to one country, and stateful streams lack AQE skew joins.
        units_df = get_dispatched_units(df).withColumn(
            "salt", spark_partition_id() % _NUM_SALT_BUCKETS
        )
        domestic_df = self._home.withColumn(
            "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
        )
        units_df = flag_matches(
            units_df, domestic_df, ["shippingcountry", "salt"], "at_home"
        )
        latest_shipment = F.max(struct("rdate", "shipmentid", "shippingcountry"))
        return units_df.groupBy(format_serial("serial").alias("serialnumber")).agg(
            F.min("rdate").alias("first_rdate"),
            F.min(when(~col("at_home"), col("rdate"))).alias("first_abroad"),
            latest_shipment["rdate"].alias("last_rdate"),
            latest_shipment["shipmentid"].alias("last_shipmentid"),
            latest_shipment["shippingcountry"].alias("last_country"),
        )
