"""Star schema for BI tools: an application fact table with four dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id

from loanflow.errors import ReconciliationError
from loanflow.operators.keyed import LookupTable, join_null_safe
from loanflow.plans.applications.cleaning import clean_applications
from loanflow.sources.versioned import KeyedTable, VersionedFolder
from loanflow.sources.workspace import scratch

# Maps each dimension's surrogate key to its natural key.
DIMENSIONS = {
    "customer_key": "customer_id",
    "region_key": "region_code",
    "product_key": "product_type",
    "channel_key": "channel",
}

_FACT_COLUMN_TYPES = {
    "load_no": "INT",
    "application_id": "STRING",
    "event_ts": "TIMESTAMP",
    "decision_status": "STRING",
    "requested_amount": "DOUBLE",
    "approved_amount": "DOUBLE",
    "credit_score": "INT",
}


class Warehouse:
    """Facts versioned by load, with append-only dimensions that keep surrogate keys stable."""

    def __init__(self, spark: SparkSession, path: str):
        column_types = {**_FACT_COLUMN_TYPES, **dict.fromkeys(DIMENSIONS, "BIGINT")}
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )
        self.facts = VersionedFolder(spark, f"{path}/facts", schema)
        self.dimensions = {
            key: KeyedTable(
                spark,
                f"{path}/{natural_key}",
                f"{key} BIGINT, {natural_key} STRING",
                keys=[],
            )
            for key, natural_key in DIMENSIONS.items()
        }

    def load(self, raw: DataFrame, load_no: int) -> None:
        """Append each raw application as a fact, unless load ``load_no`` has already completed.

        Dimension members are written before the facts that reference them and are reused when an
        interrupted load is retried.
        """
        if load_no in self.facts.versions():
            return
        cleaned = clean_applications(raw).withColumn("load_no", lit(load_no))
        with scratch(raw.sparkSession, "facts") as store:
            facts = staged = store(
                cleaned.select(*_FACT_COLUMN_TYPES, *DIMENSIONS.values())
            )
            for key, natural_key in DIMENSIONS.items():
                facts = LookupTable(self._members_for(staged, key), [natural_key]).join(
                    facts
                )

            def validate_counts(written: DataFrame) -> None:
                counts = written.agg(count("*"), *map(count, DIMENSIONS)).first()
                if set(counts) != {staged.count()}:
                    raise ReconciliationError(
                        "some facts did not find exactly one member"
                    )

            self.facts.write(
                facts.select(*_FACT_COLUMN_TYPES, *DIMENSIONS), load_no, validate_counts
            )

    def read(self) -> DataFrame:
        """Return all facts with the surrogate and natural keys of each dimension."""
        facts = self.facts.read()
        for key, dimension in self.dimensions.items():
            facts = LookupTable(dimension.read(), [key]).join(facts)
        return facts.select(
            *_FACT_COLUMN_TYPES, *(name for pair in DIMENSIONS.items() for name in pair)
        )

    def _members_for(self, rows: DataFrame, key: str) -> DataFrame:
        """Insert new members with surrogate keys above the current maximum; return the dimension."""
        dimension = self.dimensions[key]
        natural_key = DIMENSIONS[key]
        existing = dimension.read()
        max_key = existing.agg(F.max(key)).first()[0] or 0
        new_members = join_null_safe(
            rows.select(natural_key).distinct(), existing, [natural_key], "left_anti"
        )
        dimension.upsert(
            new_members.withColumn(key, monotonically_increasing_id() + max_key + 1)
        )
        return dimension.read()
