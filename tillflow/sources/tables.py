"""The stored fact tables: month-partitioned Parquet registered in a database.

A ``TableStore`` is a database in the session catalog whose tables live as
folders under one root: ``<root>/sales`` and ``<root>/stock_movements``, each
partitioned by ``event_month``. Tables are created with ``IF NOT EXISTS`` and
written by adding loads; nothing is deduplicated. Within a month, every load has a
partition of its own, named by ``load_id``. A load that is written again, such as
a retried micro-batch, replaces itself and nothing else. Batch jobs and streams
write the same way, and the partitions are registered. A filter on ``event_month``
is a partition filter, and one on ``event_time`` reaches the Parquet reader as a
pushed filter.

A table's name is a view of its loads. Loads can be replaced by others, such as many
small ones by a sorted one, in one step for readers: the new load is written while
the view hides it, then the view changes over. What a view hides is never part of the
table, so a run that breaks off leaves it whole. Replaced loads leave the catalog, but
their files stay for readers that have begun, until you remove them. From then on, the
table's rows are those found by name, not all in its folder.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillflow.schemas import TABLE_SCHEMAS


#: A load that may be written again is named by its query and micro-batch, or likewise.
_OF_STREAM = re.compile(r"(.+)-([0-9]+)")
_HIDDEN = "hidden_loads"


def _columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class TableStore:
    """Stored tables under ``root``, registered in catalog database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "retail"):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def list_tables(self) -> list[str]:
        found = {t.name for t in self.spark.catalog.listTables(self.database) if not t.isTemporary}
        return sorted(found.intersection(TABLE_SCHEMAS))

    def _loads_table(self, name: str) -> str:
        return f"`{self.database}`.`{name}_loads`"

    def create_if_absent(self, name: str) -> None:
        if self.exists(name):
            return
        schema = TABLE_SCHEMAS[name]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._loads_table(name)} ({_columns(schema)}, load_id string) "
            "USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY (event_month, load_id) LOCATION '{self.path(name)}'"
        )
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS SELECT * FROM {self._loads_table(name)}")

    def fields(self, name: str) -> list[StructField]:
        """The table's columns: the declared ones, then those added later."""
        declared = TABLE_SCHEMAS[name].fields
        known = {*TABLE_SCHEMAS[name].names, "load_id"}
        return [*declared, *(f for f in self.spark.table(self._loads_table(name)).schema.fields if f.name not in known)]

    def add_column(self, name: str, column: str, kind: str) -> None:
        """Widen the table by a column, unless it has it. It is null in the rows already stored, and in loads without it."""
        if column not in [f.name for f in self.fields(name)]:
            self.spark.sql(f"ALTER TABLE {self._loads_table(name)} ADD COLUMNS (`{column}` {kind})")
        self._hide(name, self._hidden(name))

    def append(self, name: str, rows: DataFrame, load_id: str | None = None) -> None:
        """Create the table if needed and add ``rows`` as one load, a new one unless ``load_id`` is given.

        Rows are gathered by month first, so that a load has few files; Spark splits months that are large.
        """
        self.create_if_absent(name)
        self._insert(name, self._as_stored(name, rows, F.lit(load_id or uuid.uuid4().hex)).hint("rebalance", "event_month"))

    def append_loads(self, name: str, rows: DataFrame) -> None:
        """Add many loads in one job, told apart by the column ``load_id``."""
        self.create_if_absent(name)
        self._insert(name, self._as_stored(name, rows, F.col("load_id")).hint("rebalance", "event_month", "load_id"))

    def _as_stored(self, name: str, rows: DataFrame, load_id: Column) -> DataFrame:
        """``rows`` in the order of the table's columns, the partition's last."""
        declared, found = TABLE_SCHEMAS[name].names, set(rows.columns)
        values = {
            f.name: (F.col(f.name) if f.name in declared or f.name in found else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.fields(name)
        }
        month = values.pop("event_month")
        return rows.select(*values.values(), month, load_id.alias("load_id"))

    def _insert(self, name: str, load: DataFrame) -> None:
        load.write.insertInto(self._loads_table(name), overwrite=True)

    def scan(self, name: str) -> DataFrame | None:
        """The table's rows, or None when it does not exist. Columns added to it come after the declared ones."""
        if not self.exists(name):
            return None
        self.spark.catalog.refreshTable(self._loads_table(name))
        return self.spark.table(self.qualified(name)).select(*[f.name for f in self.fields(name)])

    def scan_loads(self, name: str, loads: dict[int, list[str]]) -> DataFrame:
        """The rows of some loads (by month)."""
        chosen = [(F.col("event_month") == month) & F.col("load_id").isin(ids) for month, ids in loads.items()]
        return self.spark.table(self._loads_table(name)).where(reduce(or_, chosen)).select(*[f.name for f in self.fields(name)])

    def _hidden(self, name: str) -> dict[int, list[str]]:
        """Loads per month that the view hides."""
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").where(F.col("key") == _HIDDEN).first()
        return {int(month): loads for month, loads in json.loads(found["value"]).items()} if found else {}

    def _hide(self, name: str, loads: dict[int, list[str]]) -> None:
        """Change the view over to all loads but these, in one step."""
        loads = {month: ids for month, ids in loads.items() if ids}

        def listed(ids: list[str]) -> str:
            return ", ".join(f"'{load}'" for load in ids)

        hidden = "".join(f" AND NOT (event_month = {month} AND load_id IN ({listed(ids)}))" for month, ids in loads.items())
        properties = f"TBLPROPERTIES ('{_HIDDEN}' = '{json.dumps(loads)}')" if loads else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} {properties} AS SELECT * FROM {self._loads_table(name)} WHERE true{hidden}"
        )

    def loads(self, name: str) -> dict[int, list[str]]:
        """The loads that each month consists of, from the catalog."""
        hidden, found = self._hidden(name), defaultdict(list)
        for row in self.spark.sql(f"SHOW PARTITIONS {self._loads_table(name)}").collect():
            month, load = (part.split("=", 1)[1] for part in row["partition"].split("/"))
            if load not in hidden.get(int(month), ()):
                found[int(month)].append(load)
        return dict(found)

    def _drop_hidden(self, name: str) -> None:
        """Take what the view hides out of the catalog, and show all that is left."""
        hidden = self._hidden(name)
        for month, ids in hidden.items():
            parts = ", ".join(f"PARTITION (event_month = {month}, load_id = '{load}')" for load in ids)
            self.spark.sql(f"ALTER TABLE {self._loads_table(name)} DROP IF EXISTS {parts}")
        if hidden:
            self._hide(name, {})

    def replace_loads(self, name: str, old: dict[int, list[str]], rows: DataFrame) -> None:
        """Put ``rows`` in the place of the loads ``old`` (by month), as one load sorted by time and product.

        ``rows`` belong to the months of ``old`` and may be read from the table itself. Readers find the old rows or the
        new ones, never both or neither. Other loads may be added meanwhile, but only one run may replace loads at a time.
        """
        self._drop_hidden(name)
        new = uuid.uuid4().hex
        self._hide(name, {month: [new] for month in old})
        keys = ["event_month", "load_id", "event_time", "product_id"]
        load = self._as_stored(name, rows.where(F.col("event_month").isin(list(old))), F.lit(new))
        self._insert(name, load.repartitionByRange("event_month", "event_time", "product_id").sortWithinPartitions(*keys))
        self._hide(name, old)
        self._drop_hidden(name)

    def merge_loads(self, name: str) -> None:
        """Fold the loads of every month into one, sorted by time and product.

        The newest load of each stream stays apart, since its micro-batch may be run again and then replaces it.
        """
        loads = self.loads(name)
        newest: dict[str, int] = {}
        for stream in filter(None, map(_OF_STREAM.fullmatch, {load for ids in loads.values() for load in ids})):
            newest[stream[1]] = max(newest.get(stream[1], 0), int(stream[2]))
        apart = {f"{query}-{batch}" for query, batch in newest.items()}
        old = {month: [load for load in ids if load not in apart] for month, ids in loads.items()}
        old = {month: ids for month, ids in old.items() if len(ids) > 1}
        if old:
            self.replace_loads(name, old, self.scan_loads(name, old))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stored table folder read with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.names)


def rewrite_clustered(rows: DataFrame, path: str) -> None:
    """Write rows to a new location ordered by ``(event_time, product_id)`` per month.

    ``repartitionByRange`` gives each task one contiguous stretch of
    ``(event_month, event_time, product_id)`` (the bounds are sampled, so a hot
    month is split across tasks), and ``sortWithinPartitions`` orders each
    file. Parquet min/max statistics on ``event_time`` then let a time filter
    skip whole files and row groups.
    """
    keys = ["event_month", "event_time", "product_id"]
    (
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .partitionBy("event_month")
        .parquet(path)
    )
