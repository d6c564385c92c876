"""Approximate distinct customer counts over any date range, using stored daily HLL sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
    xxhash64,
)

from loanflow.functions.measures import distinct_sketch
from loanflow.functions.times import utc_date
from loanflow.sources.versioned import VersionedFolder
from loanflow.sources.workspace import cached

_SKETCH_KEYS = ("region_code", "event_date")
_SCHEMA = (
    "region_code STRING, event_date DATE, applications_count BIGINT, customers BINARY"
)


class DailySketches:
    """Incremental store of application counts and 16 KB customer sketches per region and day."""

    def __init__(self, spark: SparkSession, path: str):
        self._deliveries = VersionedFolder(
            spark, f"{path}/deliveries", "delivery STRING", keep=2
        )
        self._sketches = VersionedFolder(spark, f"{path}/sketches", _SCHEMA, keep=2)

    def read(self) -> DataFrame:
        """Read the latest version of the sketches, one row per region and day."""
        return self._sketches.read(self._sketches.versions()[-1:])

    def add(self, cleaned: DataFrame, batch_id: str | None = None) -> None:
        """Idempotently merge a batch of applications, from any dates, into the stored sketches.

        ``batch_id`` defaults to a checksum of the rows. The sketches are written last and act as
        the commit, so a run that fails before then has no effect.
        """
        row_hash = xxhash64(*cleaned.columns).cast("decimal(28, 0)")
        batch_sketches = (
            cleaned.dropna(subset=["customer_id", "event_ts"])
            .groupBy("region_code", utc_date("event_ts").alias("event_date"))
            .agg(
                count("*").alias("applications_count"),
                distinct_sketch("customer_id").alias("customers"),
                F.sum(row_hash).alias("checksum"),
            )
        )
        with cached(batch_sketches):
            batch_id = batch_id or str(batch_sketches.agg(F.sum("checksum")).first()[0])
            processed_ids = self._deliveries.read(self._sketches.versions()[-1:])
            if not processed_ids.filter(col("delivery") == batch_id).isEmpty():
                return
            merged = (
                self.read()
                .unionByName(batch_sketches.drop("checksum"))
                .groupBy(*_SKETCH_KEYS)
                .agg(
                    F.sum("applications_count").alias("applications_count"),
                    hll_union_agg("customers").alias("customers"),
                )
            )
            version = self._sketches.next_version()
            single_row = cleaned.sparkSession.range(1)
            self._deliveries.write(
                processed_ids.union(single_row.select(lit(batch_id))), version
            )
            self._sketches.write(merged, version)


def rolling_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and to-date distinct customers per region."""
    date_window = Window.partitionBy("region_code").orderBy(unix_date("event_date"))

    def estimate_distinct_since(start_offset: int) -> Column:
        merged = hll_union_agg("customers").over(
            date_window.rangeBetween(start_offset, 0)
        )
        return hll_sketch_estimate(merged)

    return sketches.select(
        "region_code",
        "event_date",
        "applications_count",
        hll_sketch_estimate("customers").alias("customers_day"),
        estimate_distinct_since(-6).alias("customers_7d"),
        estimate_distinct_since(Window.unboundedPreceding).alias("customers_to_date"),
    )


def customers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct customers per region over an inclusive date range."""
    return (
        sketches.filter(col("event_date").between(start_date, end_date))
        .groupBy("region_code")
        .agg(hll_sketch_estimate(hll_union_agg("customers")).alias("customers_count"))
    )
