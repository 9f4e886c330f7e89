"""Batch jobs of the refresh: silver, gold, publish, and the full refresh.

Layout of a refresh folder ``out``::

    landing/{clients,purchases}          landed text rows of the export files
    silver/{clients,purchases}           clean tables
    silver/rejected_{clients,purchases}  quarantine: dropped rows with reason
    gold/{client_summary,product_stats,monthly_sales}
    collections/{clients,products,monthly_sales}   JSON documents
    metadata/<snapshot>                  refresh metadata snapshots
    progress/                            one small JSON file per finished stage

Every stage writes its tables into a folder of its own attempt
(``<table>/attempt=<id>``), and only after all of them are written does it
append a record to ``progress``. A rerun after a stop skips stages that have a progress
record and redoes the others into a new attempt folder, so a table left
half-written by a stopped run is never the one readers are pointed to.
After a finished refresh, the next one starts over and replaces every table.
Readers resolve the current table of a stage through :func:`stage_outputs`.
"""

from __future__ import annotations

import datetime as _dt
import json
from decimal import ROUND_HALF_UP, Decimal
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import marts, metadata, quality
from tidemark.operators.cleaning import ClientCleaning, PurchaseCleaning
from tidemark.sources.files import land_client_files, land_purchase_files, publish_documents
from tidemark.tables import COLLECTIONS, DEFAULT_AS_OF, REFRESH_META_SCHEMA

STAGES = ("land", "silver", "gold", "publish")

_PROGRESS_SCHEMA = T.StructType([
    T.StructField("run", T.LongType()),        # refreshes of the folder, from 1
    T.StructField("stage", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("outputs", T.StringType()),  # JSON: table name -> path
    T.StructField("result", T.StringType()),   # JSON: stage result rows
])


class StageFailed(RuntimeError):
    """A refresh stage failed; later stages were not run."""


# ------------------------------------------------------------- progress


def _progress_path(out: str) -> str:
    return f"{out.rstrip('/')}/progress"


def _progress(spark: SparkSession, out: str) -> list:
    """Progress records of ``out``, oldest refresh first; none when it has no folder yet."""
    try:
        return sorted(spark.read.schema(_PROGRESS_SCHEMA).json(_progress_path(out)).collect(),
                      key=lambda r: r["run"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _stages(records: list) -> dict[str, dict]:
    return {r["stage"]: {"attempt": r["attempt"], "outputs": json.loads(r["outputs"]),
                         "result": json.loads(r["result"])} for r in records}


def completed_stages(spark: SparkSession, out: str) -> dict[str, dict]:
    """The latest finished run of each stage in ``out``: stage -> {outputs, result}."""
    return _stages(_progress(spark, out))


def _record_stage(spark: SparkSession, out: str, run: int, stage: str, attempt: str,
                  outputs: dict, result) -> None:
    row = [(run, stage, attempt, json.dumps(outputs), json.dumps(result, default=str))]
    spark.createDataFrame(row, _PROGRESS_SCHEMA).coalesce(1).write.mode("append").json(
        _progress_path(out))


def stage_outputs(spark: SparkSession, out: str, stage: str) -> dict[str, str]:
    """Paths of the committed tables of ``stage`` (empty when not finished)."""
    return completed_stages(spark, out).get(stage, {}).get("outputs", {})


def _attempt_path(out: str, table: str, attempt: str) -> str:
    return f"{out.rstrip('/')}/{table}/attempt={attempt}"


# ------------------------------------------------------------- stages


def land_raw(spark: SparkSession, client_files, purchase_files, out: str, attempt: str) -> dict:
    """Land both exports as text tables; returns table paths."""
    outputs = {}
    for name, frame in (("landing/clients", land_client_files(spark, client_files)),
                        ("landing/purchases", land_purchase_files(spark, purchase_files))):
        path = _attempt_path(out, name, attempt)
        frame.write.mode("overwrite").option("compression", "zstd").parquet(path)
        outputs[name] = path
    return outputs


def _landed_with_time(df: DataFrame, landed_at: _dt.datetime | None) -> DataFrame:
    if "landed_at" in df.columns:
        return df
    ts = F.lit((landed_at or _dt.datetime(1970, 1, 1)).isoformat(sep=" ")).cast("timestamp_ntz")
    return df.withColumn("landed_at", ts)


def build_silver(spark: SparkSession, client_records: DataFrame, purchase_records: DataFrame,
                 out: str, attempt: str, as_of: _dt.datetime = DEFAULT_AS_OF):
    """Profile, clean clients then purchases, gate, write silver and quarantine tables.

    Returns (counters DataFrame rows as dicts, output paths, profiles).
    """
    profiles = quality.profile_raw_tables(client_records, purchase_records).collect()
    clients = ClientCleaning(client_records, as_of).keep_winners()
    purchases = PurchaseCleaning(purchase_records, clients.clean, as_of).keep_winners()
    gate = (quality.quality_gate(clients.clean, "clients")
            .unionByName(quality.quality_gate(purchases.clean, "purchases")))
    quality.enforce_gate(gate)
    outputs = {}
    tables = {
        "silver/clients": clients.clean.orderBy("client_id"),
        "silver/purchases": purchases.clean.orderBy("purchase_id"),
        "silver/rejected_clients": clients.rejected(),
        "silver/rejected_purchases": purchases.rejected(),
    }
    for name, frame in tables.items():
        path = _attempt_path(out, name, attempt)
        frame.write.mode("overwrite").option("compression", "zstd").parquet(path)
        outputs[name] = path
    counters = []
    for dataset, stats in (("clients", clients.stats()), ("purchases", purchases.stats())):
        row = stats.first().asDict()
        for measure, value in row.items():
            if measure != "data_loss_percentage":
                counters.append({"dataset": dataset, "measure": measure, "value": int(value)})
    return counters, outputs, [p.asDict() for p in profiles]


def silver_counters_frame(spark: SparkSession, counters: list[dict]) -> DataFrame:
    return spark.createDataFrame([(c["dataset"], c["measure"], c["value"]) for c in counters],
                                 "dataset string, measure string, value bigint")


def build_gold(spark: SparkSession, silver_clients: str, silver_purchases: str, out: str,
               attempt: str):
    """Write the three gold tables from the silver tables; returns (rows, paths)."""
    clients = spark.read.parquet(silver_clients)
    purchases = spark.read.parquet(silver_purchases)
    tables = {
        "client_summary": (marts.client_summary(clients, purchases), "total_achats", "nb_achats"),
        "product_stats": (marts.product_stats(purchases), "chiffre_affaires", "nb_ventes"),
        "monthly_sales": (marts.monthly_sales(purchases), "chiffre_affaires", "nb_achats"),
    }
    rows, outputs = [], {}
    for name, (frame, money, count) in tables.items():
        path = _attempt_path(out, f"gold/{name}", attempt)
        frame.write.mode("overwrite").option("compression", "zstd").parquet(path)
        outputs[f"gold/{name}"] = path
        written = spark.read.parquet(path)
        r = written.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.col(money).cast("decimal(38,6)")).alias("m"),
                        F.sum(count).alias("c")).first()
        rows.append({"table_name": name, "row_count": int(r["n"]),
                     "revenue": (float(r["m"].quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
                                 if r["m"] is not None else 0.0),
                     "purchases": int(r["c"] or 0)})
    return rows, outputs


def gold_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["table_name"], r["row_count"], r["revenue"], r["purchases"]) for r in rows],
        "table_name string, row_count bigint, revenue double, purchases bigint")


def publish_gold(spark: SparkSession, gold: dict[str, str], meta: DataFrame, out: str,
                 attempt: str, now: _dt.datetime | None = None):
    """Check keys, publish each gold table as documents, then write new metadata.

    Returns (load rows, output paths). The metadata snapshot is written last,
    into a new folder; the table it was read from is never overwritten.
    """
    tables = {t: spark.read.parquet(gold[f"gold/{t}"]) for _, t, _ in COLLECTIONS}
    checks = None
    for collection, table, key in COLLECTIONS:
        v = quality.key_violations(tables[table], collection, key)
        checks = v if checks is None else checks.unionByName(v)
    bad = checks.limit(5).collect()
    if bad:
        raise StageFailed(f"repeated keys, publish refused: {[r.asDict() for r in bad]}")
    loads, outputs = [], {}
    for position, (collection, table, key) in enumerate(COLLECTIONS, start=1):
        path = _attempt_path(out, f"collections/{collection}", attempt)
        rec = publish_documents(tables[table], path, key)
        outputs[f"collections/{collection}"] = path
        loads.append({"position": position, "collection": collection, "count": rec["count"],
                      "elapsed_time": rec["elapsed_time"]})
    now = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    log = spark.createDataFrame(
        [(0, ld["position"], ld["collection"], ld["count"], float(ld["elapsed_time"]), now)
         for ld in loads],
        "run_id bigint, position int, collection string, count bigint, elapsed_time double, "
        "loaded_at timestamp_ntz")
    update = metadata.refresh_totals(log).drop("run_id").withColumn(
        "last_refresh", F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz"))
    snapshot = metadata.upsert_refresh_metadata(meta, update)
    path = _attempt_path(out, "metadata", attempt)
    snapshot.write.mode("overwrite").parquet(path)
    outputs["metadata"] = path
    return loads, outputs


def loads_frame(spark: SparkSession, loads: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(ld["position"], ld["collection"], ld["count"], float(ld["elapsed_time"]))
         for ld in loads], "position int, collection string, count bigint, elapsed_time double")


# ------------------------------------------------------------- full refresh


def refresh_all(spark: SparkSession, client_files, purchase_files, meta: DataFrame, out: str,
                as_of: _dt.datetime = DEFAULT_AS_OF, landed_at: _dt.datetime | None = None,
                stop_after: str | None = None) -> DataFrame:
    """Export files to published collections: land, silver, gold, publish.

    After a stop, the stages that already finished are skipped. After a finished refresh,
    everything is refreshed again from the given files. A failure stops the run; later stages do not run and the
    metadata is not changed. ``stop_after`` ends the run after that stage
    (used to hand a refresh over between runs).
    """
    records = _progress(spark, out)
    number = max((r["run"] for r in records), default=1)
    done = _stages([r for r in records if r["run"] == number])
    if "publish" in done:
        number, done = number + 1, {}
    attempt = uuid.uuid4().hex[:12]

    def run(stage, fn):
        if stage in done:
            return done[stage]
        try:
            outputs, result = fn()
        except StageFailed:
            raise
        except Exception as exc:
            raise StageFailed(f"stage {stage} failed: {exc}") from exc
        _record_stage(spark, out, number, stage, attempt, outputs, result)
        done[stage] = {"attempt": attempt, "outputs": outputs, "result": result}
        return done[stage]

    land = run("land", lambda: (land_raw(spark, client_files, purchase_files, out, attempt), None))
    if stop_after == "land":
        return None

    def silver():
        c = _landed_with_time(spark.read.parquet(land["outputs"]["landing/clients"]), landed_at)
        p = _landed_with_time(spark.read.parquet(land["outputs"]["landing/purchases"]), landed_at)
        counters, outputs, _ = build_silver(spark, c, p, out, attempt, as_of)
        return outputs, counters

    silver_stage = run("silver", silver)
    if stop_after == "silver":
        return None
    gold_stage = run("gold", lambda: tuple(reversed(build_gold(
        spark, silver_stage["outputs"]["silver/clients"],
        silver_stage["outputs"]["silver/purchases"], out, attempt))))
    if stop_after == "gold":
        return None
    pub = run("publish", lambda: tuple(reversed(publish_gold(
        spark, gold_stage["outputs"], meta, out, attempt))))
    return loads_frame(spark, pub["result"])


def collection_changes(spark: SparkSession, before: dict[str, str], after: dict[str, str]) -> DataFrame:
    """Per collection: documents before and after, added, removed, changed and unchanged.

    ``before`` and ``after`` are the outputs of two publish stages. Documents meet by
    their key; any other difference in the text of a document is a change.
    """
    def side(path: str, key: str, name: str) -> DataFrame:
        return spark.read.text(path).select(F.get_json_object("value", f"$.{key}").alias("key"),
                                            F.col("value").alias(name))

    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    out = None
    for collection, _, key in COLLECTIONS:
        name = f"collections/{collection}"
        pairs = (side(before[name], key, "old")
                 .unionByName(side(after[name], key, "new"), allowMissingColumns=True)
                 .groupBy("key").agg(F.max("old").alias("old"), F.max("new").alias("new")))
        counts = pairs.agg(
            F.count_if(old).alias("before"), F.count_if(new).alias("after"),
            F.count_if(~old).alias("added"), F.count_if(~new).alias("removed"),
            F.count_if(F.col("old") != F.col("new")).alias("changed"),
            F.count_if(F.col("old") == F.col("new")).alias("unchanged"))
        row = counts.select(F.lit(collection).alias("collection"), "*")
        out = row if out is None else out.unionByName(row)
    return out


__all__ = ["refresh_all", "build_silver", "build_gold", "publish_gold", "land_raw",
           "collection_changes", "completed_stages", "stage_outputs", "StageFailed", "REFRESH_META_SCHEMA"]
