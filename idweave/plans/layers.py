"""The derived layers of one raw snapshot, built lazily and shared within a job.

``Layers(spark, root)`` exposes bronze, identity, history and enriched tables
as properties.  Each is built once per ``Layers`` object; the identity tables,
which come out of an iterative job, are checkpointed so the large fact joins
downstream start from stored, exactly-sized inputs (adaptive execution can
then broadcast them when they are small and shuffle them when they are not).
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.columns import DEFAULT_AS_OF, DEFAULT_IDENTITY_FROM
from idweave.operators import bronze as B
from idweave.operators import cohorts as C
from idweave.operators import customers as M
from idweave.operators import enrich as E
from idweave.operators import identity as I
from idweave.session import cut_lineage
from idweave.sources.tables import RawTables


class Layers:
    def __init__(self, spark: SparkSession, root: str, as_of: str | _dt.datetime = DEFAULT_AS_OF,
                 default_from: str = DEFAULT_IDENTITY_FROM):
        self.spark = spark
        self.root = root
        self.raw = RawTables(spark, root)
        self.as_of = as_of
        self.default_from = default_from

    # --- raw ----------------------------------------------------------------------------
    @property
    def raw_tables(self) -> dict[str, DataFrame]:
        return {"raw_user_events": self.raw.events, "raw_orders": self.raw.orders,
                "raw_identity_map": self.raw.identity_map}

    # --- bronze -------------------------------------------------------------------------
    @cached_property
    def bronze_events(self) -> DataFrame:
        return B.bronze_user_events(self.raw.events)

    @cached_property
    def bronze_orders(self) -> DataFrame:
        return B.bronze_orders(self.raw.orders)

    @cached_property
    def bronze_edges(self) -> DataFrame:
        return B.bronze_identity_map(self.raw.identity_map)

    @property
    def bronze(self) -> dict[str, DataFrame]:
        return {"bronze_user_events": self.bronze_events, "bronze_orders": self.bronze_orders,
                "bronze_identity_map": self.bronze_edges}

    # --- identity -----------------------------------------------------------------------
    @cached_property
    def run_cutoffs(self) -> list:
        return I.successful_run_cutoffs(self.raw.runs)

    @cached_property
    def _timeline(self) -> list:
        """The successful runs plus one final run that sees every delivery."""
        return [*self.run_cutoffs, I.SEES_EVERYTHING]

    @property
    def _final_run(self) -> int:
        return len(self._timeline)

    @cached_property
    def versions(self) -> DataFrame:
        return cut_lineage(I.edge_versions(self.raw.identity_map, self._timeline))

    @cached_property
    def versioned_paths(self) -> DataFrame:
        return I.enumerate_paths(self.versions)

    @cached_property
    def paths(self) -> DataFrame:
        """Every simple swap path over the final edges."""
        if "versioned_paths" in self.__dict__:
            return I.holding_at(self.versioned_paths, self._final_run)
        return I.enumerate_paths(cut_lineage(I.edge_versions(self.raw.identity_map, None)))

    @cached_property
    def segments(self) -> DataFrame:
        return cut_lineage(I.identity_segments(self.raw.identity_map, self.raw.customers, self._timeline,
                                               self.default_from, paths=self.versioned_paths,
                                               versions=self.versions))

    @cached_property
    def current_segments(self) -> DataFrame:
        """The mapping that sees every delivery.

        When the run timeline is already resolved (history is needed too), its
        last run is that mapping; otherwise a single-run resolution is cheaper.
        """
        if "segments" in self.__dict__:
            return I.holding_at(self.segments, self._final_run, lo="seg_from", hi="seg_to")
        versions = cut_lineage(I.edge_versions(self.raw.identity_map, None))
        return cut_lineage(I.identity_segments(self.raw.identity_map, self.raw.customers, None, self.default_from,
                                               versions=versions))

    @cached_property
    def identity_current(self) -> DataFrame:
        return self.current_segments.select("user_id", "unified_customer_id", "effective_from")

    @cached_property
    def history_segments(self) -> DataFrame:
        """Segments of the real refresh runs only."""
        return self.segments.filter(F.col("seg_from") < F.lit(self._final_run))

    @cached_property
    def identity_history(self) -> DataFrame:
        return cut_lineage(I.identity_history(self.history_segments))

    # --- enrichment ---------------------------------------------------------------------
    @cached_property
    def events_latest(self) -> DataFrame:
        return E.events_latest_identity(self.bronze_events, self.identity_current)

    @cached_property
    def events_pit(self) -> DataFrame:
        return E.events_point_in_time(self.bronze_events, self.identity_history, self.identity_current)

    @cached_property
    def orders_latest(self) -> DataFrame:
        return E.orders_latest_identity(self.bronze_orders, self.identity_current)

    @cached_property
    def orders_pit(self) -> DataFrame:
        return E.orders_point_in_time(self.bronze_orders, self.identity_history)

    # --- gold ---------------------------------------------------------------------------
    @cached_property
    def customer_metrics(self) -> DataFrame:
        return M.customer_metrics(self.orders_latest, self.as_of)

    @cached_property
    def customer_value_metrics(self) -> DataFrame:
        return M.customer_value_metrics(self.orders_latest)

    @cached_property
    def first_activity(self) -> DataFrame:
        return C.first_activity(self.events_pit, "event_timestamp")

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return C.cohort_retention(self.events_pit, "event_timestamp")
