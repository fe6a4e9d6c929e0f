"""The layered warehouse: three namespaces that readers query by name, plus operations tables.

What readers see are views.  The rows lie in tables of their own, in one
``<layer>_store`` namespace per layer, and every change ends with a single
statement that defines a view anew.  So readers find the old rows or the new
ones, also after a stop at any point.

* **bronze**: a view adds up parts: an attached snapshot (``bronze_base``, read
  where it lies), merged parts, and an open part with one partition per loaded file
  version, so that loading a version again replaces its rows.  A clean-up merges
  the open part and small merged ones into a new part.
* **silver** and other replaced tables: a refresh writes a slot that no view reads, and
  the view switches to it.  Slots are used again once their rows were replaced more
  than ``keep_hours`` ago, so there are few copies however often a table is refreshed.
* **gold**: all tables of a publication have the same slot number, and all views read
  that number from one more view, so they switch together.
* ``ops/load_register`` -- file versions whose load started (``loaded_at``
  NULL) or completed; ``ops/load_audit`` -- what each load step did, or that it has started.

No folder is ever deleted.  Rows are freed by overwriting the warehouse's own tables.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..session import warehouse_dir
from .schemas import BRONZE_ORDER, FEEDS, SILVER_COLUMNS, Feed
from .tables import table_path

LAYERS = ("bronze", "silver", "gold")
STATE = "stratum.state"
VERSION = "_version"
# Tables without partitions of their own get a single one, so that freeing their rows leaves no file behind.
WHOLE = "_whole"
STARTED = "started"
EMPTIED = "1970-01-01T00:00:00+00:00"
# A part is merged with older ones while these aren't much larger, so each row is rewritten only a few times.
MERGE_FACTOR = 2

REGISTER_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def _text(value: str) -> str:
    """A SQL text literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def counted_write(df: DataFrame, write) -> int:
    """Run ``write(df_observed)`` and return the number of rows written.

    The count is an observed metric of the write itself, not a second job.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get.get("rows", 0) or 0)


class Warehouse:
    """A bronze / silver / gold warehouse rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "",
                 bronze_base: str | None = None, register_base: str | None = None,
                 run_id: str | None = None, keep_hours: float = 24):
        self.spark = spark
        self.root = root[:-1] if root.endswith("/") else root
        self.prefix = prefix
        self.bronze_base = bronze_base
        self.keep_hours = keep_hours
        self.register_base = register_base
        self.run_id = run_id or uuid.uuid4().hex
        self._pending_audit: list[tuple] = []
        self._pending_version_audit: list[DataFrame] = []
        self._leases: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "run", prefix: str | None = None, **kwargs) -> Warehouse:
        """A new, empty warehouse under the session's warehouse folder; its layers get a prefix of their own
        unless one is given."""
        tag = uuid.uuid4().hex[:12]
        return cls(spark, f"{warehouse_dir(spark)}/stratum-{name}-{tag}",
                   prefix=f"{name}_{tag}_" if prefix is None else prefix, **kwargs)

    # -- names and views ------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def store(self, layer: str) -> str:
        """The namespace of the tables behind a layer's views."""
        return f"{layer}_store"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}.db/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def _create_database(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION {_text(f'{self.root}/{layer}.db')}")

    def _create_table(self, layer: str, table: str, schema: T.StructType, partition_by: tuple[str, ...] = (),
                      overwrite: str = "static", buckets: tuple[int, tuple[str, ...]] | None = None) -> None:
        """Declare a stored table if it isn't there.  ``overwrite`` tells whether an overwrite replaces all
        partitions (static) or those being written (dynamic).  Refreshes write every row anew, so files are
        packed tighter than Spark does by default."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        columns += "" if partition_by else f", `{WHOLE}` int"
        parts = ", ".join(f"`{name}`" for name in partition_by or (WHOLE,))
        dealt = f" CLUSTERED BY ({', '.join(f'`{name}`' for name in buckets[1])}) INTO {buckets[0]} BUCKETS" if buckets else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(layer, table)} ({columns}) USING parquet "
                       f"OPTIONS ('partitionOverwriteMode' = '{overwrite}', 'compression' = 'zstd') "
                       f"PARTITIONED BY ({parts}){dealt} LOCATION {_text(self.location(layer, table))}")

    def _define_view(self, layer: str, name: str, query: str, state: dict | None = None) -> None:
        """Define a view, with what the warehouse must know about it, in one statement."""
        properties = f"TBLPROPERTIES ('{STATE}' = {_text(json.dumps(state))}) " if state is not None else ""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} {properties}AS {query}")

    def _state(self, layer: str, name: str) -> dict:
        if not self.exists(layer, name):
            return {}
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, name)}").where(F.col("key") == STATE).first()
        return json.loads(found["value"]) if found else {}

    def _set_state(self, layer: str, name: str, state: dict) -> None:
        self.spark.sql(f"ALTER VIEW {self.qualified(layer, name)} SET TBLPROPERTIES ('{STATE}' = {_text(json.dumps(state))})")

    def _insert(self, layer: str, table: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Overwrite a stored table, or its partitions, and return the number of rows written."""
        if partition_by:
            # Rows of a partition meet in few tasks, which then write files of a good size.
            rows = rows.hint("rebalance", *partition_by)
        name = f"{self.database(layer)}.{table}"
        written = counted_write(rows, lambda observed: observed.write.insertInto(name, overwrite=True) if partition_by
                                else observed.sparkSession.sql(self._overwrite_whole(layer, table), rows=observed))
        self.spark.catalog.refreshTable(name)
        return written

    def _overwrite_whole(self, layer: str, table: str) -> str:
        """The statement that overwrites a stored table without partitions of its own with ``rows``.

        It names the single partition.  Otherwise Spark sorts rows by it first and a task holds all of its rows.
        """
        return f"INSERT OVERWRITE TABLE {self.qualified(layer, table)} PARTITION (`{WHOLE}` = 0) SELECT * FROM {{rows}}"

    def _empty(self, layer: str, table: str) -> None:
        """Free all rows of a stored table by overwriting them with none."""
        if self.exists(layer, table):
            name = self.qualified(layer, table)
            self.spark.sql(f"ALTER TABLE {name} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'static')")
            self.spark.createDataFrame([], self.spark.table(name).schema).write.insertInto(name, overwrite=True)

    # -- setup ---------------------------------------------------------------
    def setup(self, bronze_types: dict[str, list[tuple[str, str]]] | None = None) -> DataFrame:
        """Create the three layers and declare the six bronze and six silver tables.

        Idempotent: existing namespaces and tables, and their rows, are kept.
        Returns one row per declared column (layer, table_name, column_name,
        ordinal, data_type).
        """
        for layer in LAYERS:
            self._create_database(layer)
            self._create_database(self.store(layer))
        self._create_database("ops")
        for feed in BRONZE_ORDER:
            self._declare_bronze(feed, (bronze_types or {}).get(feed.table))
            if not self.exists("silver", feed.table):
                columns = ", ".join(f"`{c.name}` {c.type}" for c in SILVER_COLUMNS[feed.table])
                self.replace("silver", feed.table, self.spark.createDataFrame([], columns))
        return self.declared_columns()

    def declared_columns(self) -> DataFrame:
        """The catalog's view of the twelve feed tables, one row per column."""
        rows = []
        for layer in ("bronze", "silver"):
            for feed in BRONZE_ORDER:
                if self.exists(layer, feed.table):
                    fields = self.spark.table(self.qualified(layer, feed.table)).schema.fields
                    rows += [(layer, feed.table, f.name.lower(), i, f.dataType.simpleString().lower()) for i, f in enumerate(fields, start=1)]
        schema = "layer string, table_name string, column_name string, ordinal int, data_type string"
        return self.spark.createDataFrame(rows, schema)

    # -- bronze --------------------------------------------------------------
    def _declare_bronze(self, feed: Feed, types: list[tuple[str, str]] | None = None) -> None:
        if self.exists("bronze", feed.table):
            return
        self._create_database("bronze")
        self._create_database(self.store("bronze"))
        columns = ", ".join(f"`{name}` {kind}" for name, kind in types or [(c.name, c.type) for c in feed.columns])
        schema = self.spark.createDataFrame([], columns).schema
        base = None if self.bronze_base is None else table_path(self.bronze_base, feed.table)
        self._define_bronze(feed, {"base": base, "merged": [], "open": self._new_open_part(feed, 0, schema), "next": 1, "replaced": {}})

    def _new_open_part(self, feed: Feed, number: int, schema: T.StructType) -> str:
        name = f"{feed.table}_{number}"
        schema = T.StructType([*schema.fields, T.StructField(VERSION, T.LongType())])
        self._create_table(self.store("bronze"), name, schema, (VERSION,), "dynamic")
        return name

    def _define_bronze(self, feed: Feed, state: dict) -> None:
        columns = ", ".join(f"`{name}`" for name in feed.names)
        sources = [f"parquet.`{state['base']}`"] if state["base"] else []
        sources += [self.qualified(self.store("bronze"), part) for part in [*state["merged"], state["open"]]]
        self._define_view("bronze", feed.table, " UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources), state)

    def read_bronze(self, table: str) -> DataFrame:
        """The bronze table: the attached base snapshot plus every appended version."""
        self._declare_bronze(FEEDS[table])
        self.spark.catalog.refreshTable(f"{self.database('bronze')}.{table}")
        return self.spark.table(self.qualified("bronze", table))

    def bronze_appended(self, table: str) -> DataFrame:
        """Rows of file versions loaded since the last clean-up, with ``_version``."""
        self._declare_bronze(FEEDS[table])
        name = self._state("bronze", table)["open"]
        self.spark.catalog.refreshTable(f"{self.database(self.store('bronze'))}.{name}")
        return self.spark.table(self.qualified(self.store("bronze"), name))

    def write_bronze_versions(self, feed: Feed, rows: DataFrame) -> int:
        """Write typed rows carrying ``_version`` into their version partitions.

        Exactly the partitions being written are replaced, so a retried or
        restarted version is not added twice.
        """
        self._declare_bronze(feed)
        return self._insert(self.store("bronze"), self._state("bronze", feed.table)["open"], rows.select(*feed.names, VERSION), (VERSION,))

    def replace_bronze(self, feed: Feed, rows: DataFrame) -> int:
        """Replace a bronze table, its attached base included, with ``rows``.

        Rows with a ``_version`` keep it, so that the version can be loaded again.  The
        view switches after the write, so a failed one leaves the previous table.
        """
        self._declare_bronze(feed)
        state = self._state("bronze", feed.table)
        store, number = self.store("bronze"), state["next"]
        versioned = VERSION in rows.columns
        merged, schema = [], rows.select(*feed.names).schema
        open_part = self._new_open_part(feed, number, schema)
        if versioned:
            written = self._insert(store, open_part, rows.select(*feed.names, VERSION), (VERSION,))
        else:
            merged = [f"{feed.table}_{number + 1}"]
            self._create_table(store, merged[0], schema)
            written = self._insert(store, merged[0], rows.select(*feed.names).hint("rebalance"))
        old = [*state["merged"], state["open"]]
        self._define_bronze(feed, {"base": None, "merged": merged, "open": open_part, "next": number + 2,
                                   "replaced": state["replaced"] | {part: _now().isoformat() for part in old}})
        return written

    def merge_bronze(self, feed: Feed) -> None:
        """Merge the open part and small merged parts into one with files of a good size."""
        self._declare_bronze(feed)
        state, store = self._state("bronze", feed.table), self.store("bronze")
        size = self.part_bytes("bronze")
        joined, kept = [state["open"]], list(state["merged"])
        total = size.get(state["open"], 0)
        if not total:
            return
        while kept and size.get(kept[-1], 0) <= MERGE_FACTOR * total:
            joined.append(kept.pop())
            total += size.get(joined[-1], 0)
        parts = [self.spark.table(self.qualified(store, part)).select(*feed.names) for part in joined]
        name, number = f"{feed.table}_{state['next']}", state["next"] + 1
        self._create_table(store, name, parts[0].schema)
        self._insert(store, name, reduce(DataFrame.unionByName, parts).hint("rebalance"))
        self._define_bronze(feed, state | {"merged": [*kept, name], "open": self._new_open_part(feed, number, parts[0].schema), "next": number + 1,
                                           "replaced": state["replaced"] | {part: _now().isoformat() for part in joined}})

    # -- replaced tables -------------------------------------------------------
    def _free_slot(self, state: dict) -> int:
        """A slot that nobody reads: one replaced long enough ago, or a new one."""
        used = [int(slot) for slot in state.get("replaced", {})]
        old = [slot for slot in used if self._is_old(state["replaced"][str(slot)], self.keep_hours)]
        return min(old, default=max([*used, state.get("slot", -1)]) + 1)

    @staticmethod
    def _is_old(replaced: str, keep_hours: float) -> bool:
        return _dt.datetime.fromisoformat(replaced) <= _now() - _dt.timedelta(hours=keep_hours)

    @staticmethod
    def _switched(state: dict, slot: int) -> dict:
        replaced = {key: at for key, at in state.get("replaced", {}).items() if key != str(slot)}
        if "slot" in state:
            replaced[str(state["slot"])] = _now().isoformat()
        return {"slot": slot, "replaced": replaced}

    def write_slot(self, layer: str, table: str, slot: int, rows: DataFrame, partition_by: tuple[str, ...] = (),
                   buckets: tuple[int, tuple[str, ...]] | None = None) -> int:
        """Overwrite a slot of a table with ``rows``.

        ``partition_by`` stores them in one folder per value.  ``buckets``, a number and
        columns, deals them into files by these columns, so that tables with equal buckets
        are joined on them without a shuffle.
        """
        self._create_database(self.store(layer))
        rows = rows.select(*[c for c in rows.columns if c not in partition_by], *partition_by)
        name = f"{table}_{slot}"
        if self.exists(self.store(layer), name) and self.slot_rows(layer, table, slot).schema.simpleString() != rows.schema.simpleString():
            # The delivered types have changed.
            self._empty(self.store(layer), name)
            self.spark.sql(f"DROP TABLE {self.qualified(self.store(layer), name)}")
        self._create_table(self.store(layer), name, rows.schema, partition_by, buckets=buckets)
        return self._insert(self.store(layer), name, rows.repartition(buckets[0], *buckets[1]) if buckets else rows, partition_by)

    def slot_rows(self, layer: str, table: str, slot: int) -> DataFrame:
        return self.spark.table(self.qualified(self.store(layer), f"{table}_{slot}")).drop(WHOLE)

    def replace(self, layer: str, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Write ``df`` as the new rows of ``layer.table`` and switch its view to them.

        The view switches only after the write succeeded, so readers never see
        an empty or partial table.
        """
        self._create_database(layer)
        state = self._state(layer, table)
        slot = self._free_slot(state)
        written = self.write_slot(layer, table, slot, df, partition_by)
        columns = ", ".join(f"`{name}`" for name in self.slot_rows(layer, table, slot).columns)
        self._define_view(layer, table, f"SELECT {columns} FROM {self.qualified(self.store(layer), f'{table}_{slot}')}", self._switched(state, slot))
        return written

    def read(self, layer: str, table: str) -> DataFrame:
        if layer == "bronze":
            return self.read_bronze(table)
        self.spark.catalog.refreshTable(f"{self.database(layer)}.{table}")
        return self.spark.table(self.qualified(layer, table))

    # -- tables published together -----------------------------------------------
    def next_publication(self, layer: str, group: str) -> int:
        """The slot number to write the next publication of a group of tables to."""
        self._create_database(layer)
        self._create_database(self.store(layer))
        return self._free_slot(self._state(self.store(layer), group))

    def publish(self, layer: str, group: str, slot: int, views: dict[str, tuple[str, ...]]) -> None:
        """Switch all views of a group to the rows written to ``slot``, with one statement.

        ``views`` maps each table to the columns that readers see.  Every view reads the
        number of the current slot from the view ``group``, so none runs ahead of the
        others.  First the views learn about the new slot, which changes no rows.
        """
        state = self._state(self.store(layer), group)
        pointer = self.qualified(self.store(layer), group)
        if not state:
            self._define_view(self.store(layer), group, f"SELECT {slot} AS slot", {"replaced": {}})
        for name, columns in views.items():
            known = {slot, state.get("slot", slot)} if self.exists(layer, name) else {slot}
            listed = ", ".join(f"`{c}`" for c in columns)
            self._define_view(layer, name, " UNION ALL ".join(
                f"SELECT {listed} FROM {self.qualified(self.store(layer), f'{name}_{number}')} WHERE (SELECT slot FROM {pointer}) = {number}"
                for number in sorted(known)))
        self._define_view(self.store(layer), group, f"SELECT {slot} AS slot", self._switched(state, slot))

    def published_rows(self, layer: str, group: str, table: str) -> DataFrame:
        """The current publication's stored rows of a table, with the columns they are partitioned by."""
        return self.slot_rows(layer, table, self._state(self.store(layer), group)["slot"])

    # -- storage -----------------------------------------------------------------
    def _folder_bytes(self, path: str) -> DataFrame:
        """path and length of all data files below a folder, from the listing alone."""
        return self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")

    def part_bytes(self, layer: str) -> dict[str, int]:
        """Bytes stored per part or slot of a layer's tables."""
        files = self._folder_bytes(f"{self.root}/{self.store(layer)}.db")
        part = F.regexp_extract("path", rf"/{self.store(layer)}\.db/([^/]+)/", 1)
        return {row.part: row.length for row in files.groupBy(part.alias("part")).agg(F.sum("length").alias("length")).collect()}

    def stored_bytes(self, layer: str) -> dict[str, int]:
        """Bytes stored per table of a layer, replaced copies and attached snapshots included."""
        total: dict[str, int] = {}
        for part, length in self.part_bytes(layer).items():
            table = part.rpartition("_")[0]
            total[table] = total.get(table, 0) + length
        if layer == "bronze":
            for feed in BRONZE_ORDER:
                if base := self._state("bronze", feed.table).get("base"):
                    total[feed.table] = total.get(feed.table, 0) + (self._folder_bytes(base).agg(F.sum("length")).first()[0] or 0)
        return total

    def free_replaced(self, keep_hours: float, groups: dict[str, tuple[str, tuple[str, ...]]]) -> None:
        """Empty the parts and slots whose rows were replaced more than ``keep_hours`` ago.

        ``groups`` maps a group of tables published together to its layer and tables.
        """
        for feed in BRONZE_ORDER:
            state = self._state("bronze", feed.table)
            for part in [part for part, at in state.get("replaced", {}).items() if self._is_old(at, keep_hours)]:
                self._empty(self.store("bronze"), part)
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(self.store('bronze'), part)}")
                del state["replaced"][part]
                self._set_state("bronze", feed.table, state)
        holders = [("silver", feed.table, "silver", (feed.table,)) for feed in BRONZE_ORDER]
        holders += [(self.store(layer), group, layer, tables) for group, (layer, tables) in groups.items()]
        for holder_layer, holder, layer, tables in holders:
            state = self._state(holder_layer, holder)
            for slot in [slot for slot, at in state.get("replaced", {}).items() if at != EMPTIED and self._is_old(at, keep_hours)]:
                for table in tables:
                    self._empty(self.store(layer), f"{table}_{slot}")
                state["replaced"][slot] = EMPTIED
                self._set_state(holder_layer, holder, state)

    # -- leases --------------------------------------------------------------------
    @contextmanager
    def lease(self, name: str, minutes: float = 240, poll_seconds: float = 1) -> Iterator[None]:
        """Hold the only lease on ``name``, waiting until others have given theirs back or let it expire.

        A lease is an empty table, as the catalog lets only one of several runs create
        it.  The lease after an expired one has the next number, so only one run takes over.
        """
        if name in self._leases:
            yield
            return
        self._create_database("ops")
        mine = None
        while mine is None:
            number = self._next_lease(name)
            if number is not None:
                until = (_now() + _dt.timedelta(minutes=minutes)).isoformat()
                lease = self.qualified("ops", f"lease_{name}_{number}")
                try:
                    self.spark.sql(f"CREATE TABLE {lease} (held int) USING parquet TBLPROPERTIES ('{STATE}' = '\"{until}\"')")
                    mine = lease
                except AnalysisException as error:
                    if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                        raise
            if mine is None:
                time.sleep(poll_seconds)
        self._leases.add(name)
        try:
            yield
        finally:
            self._leases.remove(name)
            self.spark.sql(f"DROP TABLE {mine}")

    def _next_lease(self, name: str) -> int | None:
        """The number for a new lease, or None while another is held."""
        numbers = [0]
        for row in self.spark.sql(f"SHOW TABLES IN `{self.database('ops')}` LIKE 'lease_{name}_*'").collect():
            until = self._state("ops", row.tableName)
            if until and _dt.datetime.fromisoformat(until) > _now():
                return None
            numbers.append(int(row.tableName.rpartition("_")[2]))
        return max(numbers) + 1

    # -- load register --------------------------------------------------------
    def _register_path(self) -> str:
        return f"{self.root}/ops/load_register"

    def _ops_table(self, name: str, schema: T.StructType, path: str) -> str:
        """Declare an operations table (idempotent) so it reads as empty before any write."""
        self._create_database("ops")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        qualified = self.qualified("ops", name)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl}) USING parquet LOCATION '{path}'")
        self.spark.catalog.refreshTable(f"{self.database('ops')}.{name}")
        return qualified

    def register(self) -> DataFrame:
        """Every register row: the attached base register plus this warehouse's rows."""
        own = self.spark.table(self._ops_table("load_register", REGISTER_SCHEMA, self._register_path()))
        if self.register_base is None:
            return own
        base = (self.spark.read.parquet(self.register_base)
                .select(*[F.col(f.name).cast(f.dataType) for f in REGISTER_SCHEMA.fields]))
        return base.unionByName(own)

    def record_versions(self, versions: DataFrame, completed: bool) -> None:
        """Append register rows for ``versions``: started (NULL ``loaded_at``) or completed."""
        stamp = F.current_timestamp().cast("timestamp_ntz") if completed else F.lit(None).cast("timestamp_ntz")
        (versions.select("file_path", "file_size", "modified_at", stamp.alias("loaded_at"))
                 .write.mode("append").parquet(self._register_path()))

    # -- audit ----------------------------------------------------------------
    def _audit_path(self) -> str:
        return f"{self.root}/ops/load_audit"

    def audit(self, layer: str, table: str, status: str, row_count: int | None,
              error: str | None = None, step: int | None = None) -> None:
        """Queue one audit row for a load step of this run; the next step's start or :meth:`flush_audit` writes it."""
        self._pending_audit.append((self.run_id, step, layer, table, status, row_count,
                                    error or None, _dt.datetime.now()))

    def started(self, layer: str, table: str, step: int | None = None) -> None:
        """Write that a step starts, with the outcomes of earlier ones, so that the log tells where a run stopped."""
        self.audit(layer, table, STARTED, None, None, step)
        self.flush_audit()

    def audit_versions(self, versions: DataFrame, table: str, step: int | None = None) -> None:
        """Queue one audit row per file version (with ``data_lines`` and ``bad_lines``) of a bronze load."""
        bad = F.col("bad_lines") > 0
        text = F.concat_ws("", "file_path", F.lit(" @ "), F.col("modified_at").cast("string"),
                           F.when(bad, F.concat(F.lit(": "), "bad_lines", F.lit(" bad lines"))))
        values = (F.lit(self.run_id), F.lit(step), F.lit("bronze"), F.lit(table),
                  F.when(bad, "failed").otherwise("loaded"), F.when(bad, 0).otherwise(F.col("data_lines")), text,
                  F.lit(_dt.datetime.now()))
        self._pending_version_audit.append(versions.select(
            *[value.cast(f.dataType).alias(f.name) for value, f in zip(values, AUDIT_SCHEMA.fields)]))

    def flush_audit(self) -> None:
        """Append the queued audit rows in one write."""
        frames, self._pending_version_audit = self._pending_version_audit, []
        rows, self._pending_audit = self._pending_audit, []
        if rows:
            frames.append(self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1))
        if frames:
            reduce(DataFrame.unionByName, frames).write.mode("append").parquet(self._audit_path())

    def audit_log(self) -> DataFrame:
        """Every audit row written by this warehouse's runs; a start is listed only while its step has no outcome."""
        log = self.spark.table(self._ops_table("load_audit", AUDIT_SCHEMA, self._audit_path()))
        step = ["run_id", "layer", "table_name"]
        ended = log.where(F.col("status") != STARTED).select(*step).distinct()
        return log.where(F.col("status") != STARTED).unionByName(log.where(F.col("status") == STARTED).join(ended, step, "left_anti").select(*log.columns))
