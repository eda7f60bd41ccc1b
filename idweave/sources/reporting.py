"""Results that outlast a session: stored tables, and views over them, that later sessions read by name.

Nothing but files is needed.  A record beside the tables lists all names, with the query of
each view; a session that opens the layer has every one of them as a temporary view.  Views
keep no rows of their own and follow the tables that their queries name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idweave.sources.store import TableStore

_RELATIONS = "relation_name string, relation_type string, query string"


class ReportingLayer:
    """The results published below ``root``, readable by name in ``spark`` from the start."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, TableStore(spark, root)
        self.open()

    def _relations(self) -> dict[str, tuple[str, str | None]]:
        record = self.store.read("relations")
        return {} if record is None else {r.relation_name: (r.relation_type, r.query) for r in record.collect()}

    def publish(self, tables: dict[str, DataFrame], views: dict[str, str] | None = None) -> None:
        """Store tables and the queries of views; a name that is published already is replaced.

        A table is replaced once its new rows are written in full.  Sessions that are open
        elsewhere see it when they call :meth:`open`.
        """
        for name, df in tables.items():
            self.store.write(f"tables/{name}", df)
        known = self._relations()
        now = known | {name: ("table", None) for name in tables} | {name: ("view", query) for name, query in (views or {}).items()}
        if now != known:
            self.store.write("relations", self.spark.createDataFrame([(name, *rest) for name, rest in now.items()], _RELATIONS))
        self.open()

    def open(self) -> None:
        """Bring every published name, in its newest state, into the session."""
        relations = self._relations()
        for name, (kind, _) in relations.items():
            if kind == "table":
                self.store.read(f"tables/{name}").createOrReplaceTempView(name)
        for name, (kind, query) in relations.items():
            if kind == "view":
                self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")

    def row_counts(self) -> list[tuple[str, str, int]]:
        """Name, type and number of rows of everything published, each read by its name."""
        return [(name, kind, self.spark.table(name).count()) for name, (kind, _) in self._relations().items()]
