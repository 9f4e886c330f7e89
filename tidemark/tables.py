"""Table names, schemas and readers for the landed and curated tables.

A *root* is a folder that holds one Parquet table per name, e.g.
``<root>/purchase_records.parquet``. Every job takes its root (or paths)
as arguments; nothing here names a particular location.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Default cut-off for "future" dates: rows dated after it are rejected.
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)

# Landed purchase lines: five CSV fields as text plus where the line came from.
PURCHASE_FIELDS = ("purchase_id", "client_id", "date_purchase", "amount", "product")
# Landed client lines.
CLIENT_FIELDS = ("client_id", "name", "email", "date_inscription", "country")
# Arrival order of landed lines.
ARRIVAL = ("landed_at", "src_file", "src_line")

CLIENTS_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("date_inscription", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
])

PURCHASES_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("date_purchase", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("product", T.StringType()),
])

CLIENT_SUMMARY_SCHEMA = T.StructType(CLIENTS_SCHEMA.fields + [
    T.StructField("total_achats", T.DoubleType()),
    T.StructField("panier_moyen", T.DoubleType()),
    T.StructField("nb_achats", T.LongType()),
    T.StructField("premier_achat", T.TimestampNTZType()),
    T.StructField("dernier_achat", T.TimestampNTZType()),
])

PRODUCT_STATS_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("chiffre_affaires", T.DoubleType()),
    T.StructField("prix_moyen", T.DoubleType()),
    T.StructField("nb_ventes", T.LongType()),
])

MONTHLY_SALES_SCHEMA = T.StructType([
    T.StructField("mois", T.StringType()),
    T.StructField("chiffre_affaires", T.DoubleType()),
    T.StructField("panier_moyen", T.DoubleType()),
    T.StructField("nb_achats", T.LongType()),
])

LOAD_DETAIL = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("elapsed_time", T.DoubleType()),
])

REFRESH_META_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("last_refresh", T.TimestampNTZType()),
    T.StructField("total_refresh_time_seconds", T.DoubleType()),
    T.StructField("total_records_loaded", T.LongType()),
    T.StructField("collections_refreshed", T.ArrayType(T.StringType())),
    T.StructField("details", T.ArrayType(LOAD_DETAIL)),
])

# Published collections: name, source gold table and business key, in load order.
COLLECTIONS = (
    ("clients", "client_summary", "client_id"),
    ("products", "product_stats", "product"),
    ("monthly_sales", "monthly_sales", "mois"),
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs checkpoint into it and take sub-folders of it for their outputs.
    On a cluster it must name shared storage. Only a local session without
    the setting gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        d = sc.getCheckpointDir()
    return d


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Cuts the lineage like a checkpoint, in a columnar form that later scans
    prune and filter. Row order across files is not kept; use
    :func:`checkpointed` where partition order matters.
    """
    return stored(df, new_run_dir(df.sparkSession, "stage"))


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a new Parquet table at ``path`` and read back.

    Zstandard takes a good deal less space than Spark's default for landed text and purchases.
    """
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """:func:`shared_dir`, setting ``fallback`` only when the session has none."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
