"""Raw table schemas and readers.

Each raw feed is one Parquet table under a root folder: ``<root>/<name>.parquet``.
Reads always apply the declared schema instead of trusting whatever the file
carries, so a drifted file fails instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _TS = T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_USER_EVENTS = _schema(
    ("event_id", _S), ("event_type", _S), ("user_id", _S), ("device_id", _S), ("session_id", _S),
    ("product_id", _S), ("event_timestamp", _TS), ("ingestion_timestamp", _TS), ("source_file", _S),
)
RAW_ORDERS = _schema(
    ("order_id", _S), ("user_id", _S), ("order_amount", _S), ("order_status", _S),
    ("order_timestamp", _TS), ("order_priority", _S), ("ingestion_timestamp", _TS), ("source_file", _S),
)
RAW_IDENTITY_MAP = _schema(
    ("old_user_id", _S), ("new_user_id", _S), ("effective_from", _TS), ("ingestion_timestamp", _TS),
    ("source_file", _S),
)
CUSTOMER_BASE = _schema(("user_id", _S))
REFRESH_RUNS = _schema(
    ("run_id", T.LongType()), ("logical_date", T.DateType()), ("attempt", T.IntegerType()),
    ("started_at", _TS), ("finished_at", _TS), ("state", _S),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_user_events": RAW_USER_EVENTS,
    "raw_orders": RAW_ORDERS,
    "raw_identity_map": RAW_IDENTITY_MAP,
    "customer_base": CUSTOMER_BASE,
    "refresh_runs": REFRESH_RUNS,
}

# Business columns of each raw feed (everything but the two lineage columns).
LINEAGE = ("ingestion_timestamp", "source_file")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawTables:
    """The five raw inputs under one root folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def events(self) -> DataFrame:
        return read_raw(self.spark, self.root, "raw_user_events")

    @property
    def orders(self) -> DataFrame:
        return read_raw(self.spark, self.root, "raw_orders")

    @property
    def identity_map(self) -> DataFrame:
        return read_raw(self.spark, self.root, "raw_identity_map")

    @property
    def customers(self) -> DataFrame:
        return read_raw(self.spark, self.root, "customer_base")

    @property
    def runs(self) -> DataFrame:
        return read_raw(self.spark, self.root, "refresh_runs")
