"""Silver and gold tables under fixed names, kept as complete versions that switch in one step.

Layout of a ``place``, a folder that stays (by default in the warehouse, never among checkpoints)::

    <table>/attempt=<id>   the table as one refresh wrote it
    switches               one row per switch: its number, the version and the attempt that readers get

A refresh writes all its tables under an attempt of its own and then appends one row to ``switches``. The names
are views on the attempt of the last switch, so this one row moves all of them. A run that stops earlier
leaves readers where they were, and restoring a version is one more row. Refreshes of one place must not overlap.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import money_sum, round_money
from tidemark.operators import marts
from tidemark.operators.cleaning import ClientCleaning, PurchaseCleaning
from tidemark.tables import DEFAULT_AS_OF, stored

TABLES = ("clients", "purchases", "gold_client_summary", "gold_product_stats", "gold_monthly_sales")
_SWITCHES = "switch bigint, version bigint, attempt string"


@dataclass
class VersionedTables:
    """The five tables in ``place``; their names are views in ``database``."""

    spark: SparkSession
    place: str | None = None
    database: str = "default"

    def __post_init__(self):
        if self.place is None:
            self.place = self.spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/sales_tables"

    def switches(self) -> list:
        """Every switch so far, oldest first."""
        try:
            rows = self.spark.read.schema(_SWITCHES).json(f"{self.place}/switches").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        return sorted(rows, key=lambda r: r.switch)

    def versions(self) -> dict[int, str]:
        """The attempt that wrote each finished version."""
        return {r.version: r.attempt for r in self.switches()}

    def current(self) -> int | None:
        """The version that readers of the names get."""
        switches = self.switches()
        return switches[-1].version if switches else None

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table of one version, or of the current one."""
        attempt = self.versions()[self.current() if version is None else version]
        return self.spark.read.parquet(f"{self.place}/{table}/attempt={attempt}")

    def refresh(self, client_records: DataFrame, purchase_records: DataFrame,
                as_of: _dt.datetime = DEFAULT_AS_OF) -> int:
        """Clean the landed lines, build gold from the written silver tables, and switch readers to the new version."""
        attempt = f"run-{uuid.uuid4().hex}"

        def written(name: str, table: DataFrame) -> DataFrame:
            return stored(table, f"{self.place}/{name}/attempt={attempt}")

        clients = written("clients", ClientCleaning(client_records, as_of).clean)
        purchases = written("purchases", PurchaseCleaning(purchase_records, clients, as_of).clean)
        written("gold_client_summary", marts.client_summary(clients, purchases))
        written("gold_product_stats", marts.product_stats(purchases))
        written("gold_monthly_sales", marts.monthly_sales(purchases))
        version = max(self.versions(), default=0) + 1
        self._switch(version, attempt)
        return version

    def restore(self, version: int) -> None:
        """Make an earlier version current again; no table is written."""
        self._switch(version, self.versions()[version])

    def _switch(self, version: int, attempt: str) -> None:
        number = len(self.switches()) + 1
        self.spark.createDataFrame([(number, version, attempt)], _SWITCHES).coalesce(1) \
            .write.mode("append").json(f"{self.place}/switches")
        for name in TABLES:  # the same text each time: only a new place or catalog changes a view
            columns = ", ".join(f"`{c}`" for c in self.read(name).columns)
            self.spark.sql(f"""CREATE OR REPLACE VIEW {self.database}.{name} AS
                SELECT {columns} FROM parquet.`{self.place}/{name}`
                WHERE attempt = (SELECT max_by(attempt, switch) FROM json.`{self.place}/switches`)""")


def describe_named_tables(spark: SparkSession, database: str = "default") -> DataFrame:
    """One row per column of the named tables: place, type, rows and nulls."""
    out = None
    for name in TABLES:
        table = spark.table(f"{database}.{name}")
        columns = F.array(*[
            F.struct(F.lit(field.name).alias("column_name"), F.lit(i).alias("position"),
                     F.lit(field.dataType.simpleString()).alias("data_type"),
                     F.count(F.lit(1)).alias("row_count"),
                     F.count_if(F.col(field.name).isNull()).alias("null_count"))
            for i, field in enumerate(table.schema, 1)])
        rows = table.agg(columns.alias("c")).select(F.lit(name).alias("table_name"), F.inline("c"))
        out = rows if out is None else out.unionByName(rows)
    return out


def describe_versions(tables: VersionedTables) -> DataFrame:
    """One row per version and table: rows, revenue, and whether readers of the name get it."""
    money = {"purchases": "amount", "gold_client_summary": "total_achats",
             "gold_product_stats": "chiffre_affaires", "gold_monthly_sales": "chiffre_affaires"}
    current, out = tables.current(), None
    for version in tables.versions():
        for name in TABLES:
            revenue = (F.coalesce(round_money(money_sum(money[name])), F.lit(0.0)) if name in money
                       else F.lit(None).cast("double"))
            row = tables.read(name, version).agg(F.count(F.lit(1)).alias("row_count"), revenue.alias("revenue")) \
                .select(F.lit(version).alias("version"), F.lit(name).alias("table_name"), "*",
                        F.lit(version == current).alias("is_current"))
            out = row if out is None else out.unionByName(row)
    return out
