"""Keyed tables stored in parts, so that a batch rewrites only the parts its keys fall into.

A table is cut into a fixed number of parts by a hash of its key.  A merge reads and
rewrites the parts that hold a key of the batch and leaves the files of all others alone.

One manifest, a small file per commit, names the current files of every part of every table.
New parts are invisible until the next manifest names them, so tables merged together appear
together or not at all, and a job stopped anywhere leaves the last published state in force.
Manifests are numbered and never overwritten: of two writers that start from the same state,
the second fails.

A backlog of batches is merged in one pass.  Each row is then written once, with the batches
that it holds for, and every manifest says which batch its tables stand at.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Holds the number of a row's part while it is written; also the name of the parts' folders.
_PART = "_part"
#: Stored with each row: whether the merge that wrote it also brought it.
_NEW = "_new"
#: Stored with each row of a backlog: the batch that brought it and the one that replaced it.
_SINCE, _UNTIL = "_since", "_until"


@dataclass(frozen=True)
class Merged:
    """What a merge did: rows under keys that the table did not hold, and rows that took the place of others."""

    inserted: int = 0
    replaced: int = 0


@dataclass
class _Table:
    schema: str
    parts: dict[str, dict] = field(default_factory=dict)


@dataclass(frozen=True)
class Backlog:
    """The states of a table after each of several batches, number 0 being the one before them."""

    name: str
    before: _Table
    touched: set[str]
    parts: list[dict[str, dict]]
    merged: list[Merged]


class PartStore:
    """Tables in parts below one folder.  ``merge`` prepares changes, ``commit`` publishes them all at once."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 8):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(self.root).getFileSystem(conf)
        self._files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), conf)
        self._no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        self._staged: dict[str, _Table] = {}
        self._own: set[str] = set()
        self._superseded: list[str] = []
        self.refresh()

    # --- manifests ----------------------------------------------------------------------

    def refresh(self, version: int | None = None) -> None:
        """Turn to the newest published state, or an earlier one, and forget changes not committed."""
        folder = self._path(f"{self.root}/manifests")
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        self.version = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0) if version is None else version
        published = self._load(self.version) if self.version else {"tables": {}, "note": {}}
        self._tables = {name: _Table(**t) for name, t in published["tables"].items()}
        #: What the last commit said about itself.
        self.note: dict = published["note"]
        self._staged = {}

    def _load(self, version: int) -> dict:
        lines = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils
        stream = self._fs.open(self._path(f"{self.root}/manifests/{version:09d}.json"))
        try:
            return json.loads(lines.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, **note: object) -> None:
        """Publish all merges since the last commit, together with ``note``."""
        tables = self._tables | self._staged
        text = json.dumps({"tables": {name: t.__dict__ for name, t in tables.items()}, "note": note})
        draft = self._path(f"{self.root}/manifests/.{uuid.uuid4().hex}")
        stream = self._fs.create(draft)
        stream.write(text.encode())
        stream.close()
        # Fails if another writer has published this version.
        self._files.rename(draft, self._path(f"{self.root}/manifests/{self.version + 1:09d}.json"), self._no_options)
        before = {p["folder"] for t in self._tables.values() for p in t.parts.values()}
        now = {p["folder"] for t in tables.values() for p in t.parts.values()}
        self.version, self._tables, self._staged, self.note = self.version + 1, tables, {}, note
        # Readers may still hold the state before this one; what only older ones named can go.
        for folder in self._superseded:
            self._fs.delete(self._path(folder), True)
        self._superseded = sorted((before - now) & self._own)

    def notes(self, columns: str) -> DataFrame:
        """What every commit said about itself, oldest first by ``version``; ``columns`` declares the values to read."""
        if not self.version:
            return self.spark.createDataFrame([], f"version bigint, {columns}")
        found = self.spark.read.schema(f"note struct<{columns}>").json(f"{self.root}/manifests")
        version = F.regexp_extract(F.col("_metadata.file_name"), r"^(\d+)", 1).cast("bigint")
        return found.select(version.alias("version"), "note.*")

    # --- tables -------------------------------------------------------------------------

    def files(self, name: str) -> dict[int, str]:
        """Folder of each part that holds rows, as published."""
        table = self._tables.get(name)
        return {} if table is None else {int(n): p["folder"] for n, p in table.parts.items()}

    def row_count(self, name: str) -> int:
        """Rows of a table as published, known without reading it."""
        table = self._tables.get(name)
        return 0 if table is None else sum(p["rows"] for p in table.parts.values())

    def read(self, name: str) -> DataFrame | None:
        """A table as published, or None before its first commit.  It can be read until the commit after next."""
        table = self._tables.get(name)
        return None if table is None else self._read(table, table.parts)

    def _read(self, table: _Table, numbers: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(table.schema))
        stored: dict[int | None, list[str]] = {}
        for part in (table.parts[n] for n in numbers if n in table.parts):
            stored.setdefault(part.get("batch"), []).append(part["folder"])
        found = []
        for batch, folders in stored.items():
            if batch is None:
                found.append(self.spark.read.schema(schema).parquet(*folders))
            else:
                held = StructType([*schema.fields, StructField(_SINCE, IntegerType()), StructField(_UNTIL, IntegerType())])
                found.append(self.spark.read.schema(held).parquet(*folders).filter(
                    (F.col(_SINCE) <= batch) & (F.col(_UNTIL).isNull() | (F.col(_UNTIL) > batch))).drop(_SINCE, _UNTIL))
        return reduce(DataFrame.union, found) if found else self.spark.createDataFrame([], schema)

    def place(self, *key: str | Column) -> Column:
        """Number of the part that rows with this key belong to."""
        return F.pmod(F.xxhash64(*key), F.lit(self.parts)).cast("int")

    def merge(self, name: str, rows: DataFrame, key: Sequence[str | Column], latest: Callable[[DataFrame], DataFrame],
              touched: Iterable[int] | None = None) -> Merged:
        """Prepare a table's next state: its rows and the new ones, brought to one row per key by ``latest``.

        ``latest`` gets all rows of a key together and passes on whole rows.  Rows are dealt to
        parts by ``key``; it may be coarser than the table's own.  ``touched`` names the parts
        that ``rows`` fall into, where the caller knows them; otherwise ``rows`` is computed twice.
        """
        table = self._tables.get(name) or _Table(rows.schema.json())
        if touched is None:
            touched = [r[0] for r in rows.select(self.place(*key)).distinct().collect()]
        numbers = {str(n) for n in touched}
        self._staged.setdefault(name, table)
        if not numbers:
            return Merged()
        both, held = rows.withColumn(_NEW, F.lit(True)), numbers & table.parts.keys()
        if held:
            both = self._read(table, held).withColumn(_NEW, F.lit(False)).unionByName(both)
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        latest(both).withColumn(_PART, self.place(*key)).hint("rebalance", _PART).write.partitionBy(_PART).parquet(folder)
        # Counted from what was written, so tasks that ran twice count once.
        counts = self.spark.read.schema(f"{_NEW} boolean, {_PART} int").parquet(folder).groupBy(_PART).agg(F.count("*").alias("rows"), F.count_if(F.col(_NEW)).alias("new")).collect()
        written = {str(r[_PART]): {"folder": f"{folder}/{_PART}={r[_PART]}", "rows": r["rows"]} for r in counts}
        self._own |= {p["folder"] for p in written.values()}
        self._staged[name] = _Table(table.schema, {n: p for n, p in table.parts.items() if n not in numbers} | written)
        inserted = sum(r["rows"] for r in counts) - sum(table.parts[n]["rows"] for n in held)
        return Merged(inserted, sum(r["new"] for r in counts) - inserted)

    def merge_batches(self, name: str, rows: DataFrame, key: Sequence[str | Column], latest: Callable[[DataFrame, str, str], DataFrame],
                      batch: str, count: int, touched: Iterable[int]) -> Backlog:
        """Prepare a table's states after each of ``count`` batches; :meth:`turn_to` stages one of them.

        ``rows`` have the number of their batch, from 1, in the column ``batch``.  ``latest`` gets rows with the
        names of two columns, their batch and the one to add: the batch that replaces a row, see
        :func:`idweave.operators.bronze.latest_by_batch`.  The other arguments are those of :meth:`merge`.
        """
        table = self._tables.get(name) or _Table(rows.drop(batch).schema.json())
        numbers = {str(n) for n in touched}
        backlog = Backlog(name, table, numbers, [{} for _ in range(count + 1)], [Merged()] * (count + 1))
        if not numbers:
            return backlog
        both, held = rows.withColumnRenamed(batch, _SINCE), numbers & table.parts.keys()
        if held:
            both = self._read(table, held).withColumn(_SINCE, F.lit(0)).unionByName(both)
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        latest(both, _SINCE, _UNTIL).withColumn(_PART, self.place(*key)).hint("rebalance", _PART).write.partitionBy(_PART).parquet(folder)
        written = self.spark.read.schema(f"{_SINCE} int, {_UNTIL} int, {_PART} int").parquet(folder)
        changes = written.select(_PART, F.inline(F.array(
            F.struct(F.col(_SINCE).alias("batch"), F.lit(1).alias("came"), F.lit(0).alias("went")),
            F.struct(F.col(_UNTIL).alias("batch"), F.lit(0).alias("came"), F.lit(1).alias("went"))))).filter("batch IS NOT NULL")
        rows_now: dict[str, int] = {}
        counts: dict[int, list] = {}
        for r in changes.groupBy("batch", _PART).agg(F.sum("came").alias("came"), F.sum("went").alias("went")).collect():
            counts.setdefault(r["batch"], []).append(r)
        for n in range(count + 1):
            for r in counts.get(n, []):
                part = str(r[_PART])
                rows_now[part] = rows_now.get(part, 0) + r["came"] - r["went"]
            went = sum(r["went"] for r in counts.get(n, []))
            backlog.merged[n] = Merged(sum(r["came"] for r in counts.get(n, [])) - went, went)
            backlog.parts[n] = {p: {"folder": f"{folder}/{_PART}={p}", "rows": k, "batch": n} for p, k in rows_now.items()}
        self._own |= {p["folder"] for p in backlog.parts[count].values()}
        return backlog

    def turn_to(self, backlog: Backlog, batch: int) -> Merged:
        """Stage a table's state after one batch of a backlog; returns what that batch did."""
        others = {n: p for n, p in backlog.before.parts.items() if n not in backlog.touched}
        self._staged[backlog.name] = _Table(backlog.before.schema, others | backlog.parts[batch])
        return backlog.merged[batch]
