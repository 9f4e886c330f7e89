"""Rule-by-rule cleaning of landed client and purchase lines.

Each landed row is tagged with the first rule it fails (``reason``), or
none. The silver tables, the quarantine tables, the per-rule counters and
the outlier fence all derive from that one tagging, so they cannot disagree.

Client rules, in order:
  1. ``null_critical``  client_id (parsed) or e-mail missing
  2. ``invalid_date``   date_inscription not a valid ISO date
  3. ``future_date``    date_inscription after ``as_of``
  4. ``invalid_email``  normalized e-mail does not match the pattern
  5. ``duplicate``      not the earliest arrival of its client_id
  6. ``duplicate``      not the earliest arrival of its e-mail (after 5)

Purchase rules, in order:
  1. ``null_critical``  purchase_id, client_id (parsed), amount or date missing
  2. ``invalid_date``   date_purchase not a valid ISO date
  3. ``future_date``    date_purchase after ``as_of``
  4. ``invalid_amount`` amount not a decimal number, NaN, or not above 0
  5. ``invalid_client`` client_id not among the clean clients
  6. ``outlier``        amount outside the interquartile fence of rows left
  7. ``duplicate``      not the earliest arrival of its purchase_id

Arrival order is ``(landed_at, src_file, src_line)``. Copies of one landed
line share all three, so ties are broken by a row id taken at the scan
(``monotonically_increasing_id`` of a file scan is stable when a task is
recomputed, because file splits do not change within a job).

De-duplication is an aggregation, ``min(struct(arrival, ...))`` per key, so a
key with a huge number of rows is reduced map-side before the shuffle. Rows
are told apart as kept or duplicate by a join on the unique row id, which
never skews.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import (
    amount_from_text,
    id_from_text,
    is_valid_email,
    normalize_email,
    null_if_token,
    parse_id,
    strip_text,
    timestamp_from_text,
)
from tidemark.operators.id_sets import id_set, with_membership
from tidemark.operators.quantiles import approx_fence, exact_fence
from tidemark.operators.skew import hot_keys, salted_join
from tidemark.tables import ARRIVAL, DEFAULT_AS_OF, staged

ROW_ID = "_row"
# Landing batch of a row: (BATCH, ROW_ID) identifies a landed row across batches.
BATCH = "_batch"
ROW_KEY = (BATCH, ROW_ID)
KEPT = "kept"

CLIENT_REASONS = ("null_critical", "invalid_date", "future_date", "invalid_email", "duplicate")
PURCHASE_REASONS = ("null_critical", "invalid_date", "future_date", "invalid_amount",
                    "invalid_client", "outlier", "duplicate")

CLIENT_COLUMNS = ("client_id", "name", "email", "date_inscription", "country")
PURCHASE_COLUMNS = ("purchase_id", "client_id", "date_purchase", "amount", "product")


def ntz_literal(ts: _dt.datetime | str) -> Column:
    """A zone-free timestamp literal (independent of the session time zone)."""
    text = ts if isinstance(ts, str) else ts.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def _arrival_cols() -> list[Column]:
    return [F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
            F.col("src_file"), F.col("src_line").cast("long").alias("src_line")]


def spread_scan(df: DataFrame) -> DataFrame:
    """Rebalance a scan that has splits for less than half of the cluster's cores.

    Landed tables usually arrive as many files and already scan in parallel;
    a table stored as one or two large row groups would otherwise be parsed
    by one or two tasks. Call this after taking the row id, which depends on
    the scan's splits.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 < cores:
        # Hash of the row id: a retried task sends every row to the same
        # partition again, without the sort a round-robin split needs.
        if ROW_ID in df.columns:
            return df.repartition(cores, ROW_ID)
        return df.repartition(cores)
    return df


# ---------------------------------------------------------------- typing


def _purchase_texts(records: DataFrame, row_id: bool, batch: int = 0) -> DataFrame:
    """Stage 1 and 2: null tokens to null, then trimmed text per field.

    Parsing happens in a later projection over these columns, so each regular
    expression runs once per value instead of once per use.
    """
    raw = records.select(
        *_arrival_cols(),
        *([F.lit(batch).cast("long").alias(BATCH), F.monotonically_increasing_id().alias(ROW_ID)]
          if row_id else []),
        F.col("purchase_id").alias("purchase_id_text"),
        *[null_if_token(c).alias(f"_{c}") for c in PURCHASE_COLUMNS])
    raw = spread_scan(raw)
    return raw.select(
        "*", *[strip_text(F.col(f"_{c}")).alias(f"_t_{c}") for c in PURCHASE_COLUMNS])


def typed_purchase_lines(records: DataFrame) -> DataFrame:
    """Every landed purchase line with its typed values; nothing dropped.

    Ids, dates and amounts that do not parse are null; the product is
    trimmed (null when null or a null token).
    """
    t = _purchase_texts(records, row_id=False)
    return t.select(
        "src_file", "src_line", "landed_at",
        id_from_text("_t_purchase_id").alias("purchase_id"),
        id_from_text("_t_client_id").alias("client_id"),
        timestamp_from_text("_t_date_purchase").alias("date_purchase"),
        amount_from_text("_t_amount").alias("amount"),
        F.col("_t_product").alias("product"))


def _purchase_lines(records: DataFrame, batch: int = 0) -> DataFrame:
    t = _purchase_texts(records, row_id=True, batch=batch)
    return t.select(
        *ARRIVAL, *ROW_KEY, "purchase_id_text",
        id_from_text("_t_purchase_id").alias("purchase_id"),
        id_from_text("_t_client_id").alias("client_id"),
        timestamp_from_text("_t_date_purchase").alias("date_purchase"),
        amount_from_text("_t_amount").alias("amount"),
        strip_text(F.coalesce("_product", F.lit("Unknown Product"))).alias("product"),
        F.col("_date_purchase").isNotNull().alias("_has_date"),
        F.col("_amount").isNotNull().alias("_has_amount"))


def _client_lines(records: DataFrame) -> DataFrame:
    raw = records.select(
        *_arrival_cols(),
        F.lit(0).cast("long").alias(BATCH), F.monotonically_increasing_id().alias(ROW_ID),
        F.col("client_id").alias("client_id_text"),
        *[null_if_token(c).alias(f"_{c}") for c in CLIENT_COLUMNS])
    t = spread_scan(raw).select("*", strip_text("_client_id").alias("_t_client_id"),
                   strip_text("_date_inscription").alias("_t_date"))
    return t.select(
        *ARRIVAL, *ROW_KEY, "client_id_text",
        id_from_text("_t_client_id").alias("client_id"),
        strip_text(F.coalesce("_name", F.lit("Unknown"))).alias("name"),
        F.col("_email").isNotNull().alias("_has_email"),
        normalize_email("_email").alias("email"),
        timestamp_from_text("_t_date").alias("date_inscription"),
        strip_text(F.coalesce("_country", F.lit("Unknown"))).alias("country"))


# ---------------------------------------------------------------- helpers


def _first_arrival(df: DataFrame, key: str, carry: tuple[str, ...]) -> DataFrame:
    """The earliest-arriving row per ``key`` (an aggregation, skew-safe)."""
    w = F.min(F.struct(*[F.col(c) for c in (*ARRIVAL, *ROW_KEY, *carry)])).alias("w")
    return df.groupBy(key).agg(w).select(key, *[F.col(f"w.{c}").alias(c)
                                                for c in (*ARRIVAL, *ROW_KEY, *carry)])


def _first_purchases(passing: DataFrame) -> DataFrame:
    """The earliest-arriving line per purchase id.

    Most ids have one line, which is kept as it is. Only lines of repeated ids are sorted and shuffled.
    """
    carry = ("client_id", "date_purchase", "amount", "product")
    repeated = id_set(passing.groupBy("purchase_id").count().where("count > 1"), "purchase_id")
    if repeated is None:
        return _first_arrival(passing, "purchase_id", carry)
    lines = with_membership(passing, "purchase_id", repeated, "_repeated")
    return (lines.where(~F.col("_repeated")).select("purchase_id", *ARRIVAL, *ROW_KEY, *carry)
            .unionByName(_first_arrival(lines.where("_repeated"), "purchase_id", carry)))


def _mark_kept(passing: DataFrame, winners: DataFrame) -> DataFrame:
    """Tag rows of ``passing`` that are not a winner as ``duplicate``."""
    ids = winners.select(*ROW_KEY, F.lit(True).alias("_won"))
    return (passing.join(ids, list(ROW_KEY), "left")
            .withColumn("reason", F.when(F.col("_won").isNull(), F.lit("duplicate")))
            .drop("_won"))


def _counts(tagged: DataFrame, clean: DataFrame, reasons: tuple[str, ...]) -> DataFrame:
    """One row of per-reason counters from tagged rows and the clean table."""
    rows = tagged.select(F.coalesce("reason", F.lit("")).alias("r")).unionByName(
        clean.select(F.lit(KEPT).alias("r")))
    r = F.col("r")
    initial = F.count_if(r != KEPT).alias("initial_rows")
    passing = F.count_if(r == "").alias("_passing")
    final = F.count_if(r == KEPT).alias("final_rows")
    per = [F.count_if(r == x).alias(x) for x in reasons if x != "duplicate"]
    return named_counters(rows.agg(initial, *per, passing, final), reasons)


def named_counters(out: DataFrame, reasons: tuple[str, ...]) -> DataFrame:
    """The counter row from one of ``initial_rows``, each reason, ``_passing`` and ``final_rows``."""
    names = {x: f"removed_{_counter_name(x)}" for x in reasons}
    cols = [F.col("initial_rows")]
    for x in reasons:
        if x == "duplicate":
            cols.append((F.col("_passing") - F.col("final_rows")).alias(names[x]))
        else:
            cols.append(F.col(x).alias(names[x]))
    loss = F.when(F.col("initial_rows") > 0,
                  (F.col("initial_rows") - F.col("final_rows")).cast("double")
                  / F.col("initial_rows") * 100).otherwise(F.lit(0.0))
    return out.select(*cols, F.col("final_rows"), loss.alias("data_loss_percentage"))


def _counter_name(reason: str) -> str:
    return {
        "null_critical": "null_critical",
        "invalid_date": "invalid_dates",
        "future_date": "future_dates",
        "invalid_email": "invalid_emails",
        "invalid_amount": "invalid_amounts",
        "invalid_client": "invalid_clients",
        "outlier": "outliers",
        "duplicate": "duplicates",
    }[reason]


# ---------------------------------------------------------------- clients


@dataclass
class ClientCleaning:
    """Cleaning of landed client lines; every attribute is a lazy DataFrame."""

    records: DataFrame
    as_of: _dt.datetime = DEFAULT_AS_OF
    tagged_rows: DataFrame = field(init=False)
    clean: DataFrame = field(init=False)

    def __post_init__(self):
        as_of = ntz_literal(self.as_of)
        lines = _client_lines(self.records)
        reason = (F.when(F.col("client_id").isNull() | ~F.col("_has_email"), "null_critical")
                  .when(F.col("date_inscription").isNull(), "invalid_date")
                  .when(F.col("date_inscription") > as_of, "future_date")
                  .when(~is_valid_email(F.col("email")), "invalid_email"))
        # Written once to the shared checkpoint folder: counters, quarantine
        # and de-duplication all read the tagged rows without re-parsing.
        self.tagged_rows = staged(lines.withColumn("reason", reason))
        passing = self.tagged_rows.where(F.col("reason").isNull())
        by_id = _first_arrival(passing, "client_id", ("name", "email", "date_inscription", "country"))
        self._winners = _first_arrival(by_id, "email",
                                       ("client_id", "name", "date_inscription", "country"))
        self.clean = self._winners.select(*CLIENT_COLUMNS)

    def keep_winners(self) -> ClientCleaning:
        """Stage the first arrivals, so that tables and counters share one de-duplication."""
        self._winners = staged(self._winners)
        self.clean = self._winners.select(*CLIENT_COLUMNS)
        return self

    def rejected(self) -> DataFrame:
        """Every dropped row with the first rule it failed."""
        failed = self.tagged_rows.where(F.col("reason").isNotNull())
        passing = _mark_kept(self.tagged_rows.where(F.col("reason").isNull()).drop("reason"),
                             self._winners)
        out = failed.unionByName(passing).where(F.col("reason").isNotNull())
        return out.select("src_file", "src_line", F.col("client_id_text").alias("client_id"),
                          "reason")

    def stats(self) -> DataFrame:
        return _counts(self.tagged_rows, self.clean, CLIENT_REASONS)


# ---------------------------------------------------------------- purchases

# Sums of amounts below this are exact decimals; a client with a greater one gets a double sum.
_EXACT_BELOW = 1e24


def tag_lines(records: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, batch: int = 0) -> DataFrame:
    """Landed purchase lines tagged with the first failed rule among rules 1-4 (``batch`` numbers the landing batch)."""
    reason = (F.when(F.col("purchase_id").isNull() | F.col("client_id").isNull()
                     | ~F.col("_has_amount") | ~F.col("_has_date"), "null_critical")
              .when(F.col("date_purchase").isNull(), "invalid_date")
              .when(F.col("date_purchase") > ntz_literal(as_of), "future_date")
              .when(F.col("amount").isNull() | F.isnan("amount") | (F.col("amount") <= 0),
                    "invalid_amount"))
    # The id's text is kept only where it is not the plain number: later steps move every line several times.
    text = F.col("purchase_id_text")
    return (_purchase_lines(records, batch).withColumn("reason", reason).drop("_has_date", "_has_amount")
            .withColumn("purchase_id_text", F.when(~text.eqNullSafe(F.col("purchase_id").cast("string")), text)))


def tag_through_client_check(records: DataFrame, clean_clients: DataFrame,
                             as_of: _dt.datetime = DEFAULT_AS_OF, batch: int = 0) -> DataFrame:
    """Landed purchase lines tagged with the first failed rule among rules 1-5, written once in the shared folder.

    Rules 1 to 5 depend only on the row and the clean clients, so rows can be tagged once, batch by batch.
    """
    ids = records.select(parse_id("client_id").alias("_checked"))
    return recheck_clients(tag_lines(records, as_of, batch), clean_clients, ids)


def recheck_clients(tagged: DataFrame, clean_clients: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Tagged lines with the client check (rule 5) done, or redone, against ``clean_clients``; written once.

    Lines that failed an earlier rule meet no client. The lines stay where they are, unless client ids are too
    scattered for a set that every task can hold. Then they are joined, and very frequent clients are
    found in ``ids``, the lines' client ids as ``_checked``, if these are cheaper to read than the lines.
    """
    to_check = F.coalesce(F.col("reason") == "invalid_client", F.lit(True))
    rows = tagged.withColumn("_checked", F.when(to_check, F.col("client_id")))
    known = id_set(clean_clients, "client_id")
    if known is not None:
        joined = with_membership(rows, "_checked", known, "_known")
    else:
        hot = hot_keys(rows if ids is None else ids, "_checked")
        clients = clean_clients.select(F.col("client_id").alias("_checked"), F.lit(True).alias("_known"))
        joined = salted_join(rows, clients, "_checked", "left", hot, F.col(ROW_ID))
    reason = F.when(F.col("_checked").isNull(), F.col("reason")).when(
        ~F.coalesce("_known", F.lit(False)), "invalid_client")
    return staged(joined.withColumn("reason", reason).select(*tagged.columns))


@dataclass
class PurchaseCleaning:
    """Cleaning of landed purchase lines against the clean clients.

    Building it stages the rows tagged through the client check, and computes the outlier fence, a single row that the rest of the
    plan uses as literals. Everything after that stays lazy; :meth:`keep_winners`
    stages the clean rows too, for callers that read them several times.

    ``tagged`` may hold rows already tagged by :func:`tag_through_client_check`
    (for instance accumulated batch by batch); then only the fence and the
    first-arrival rule run.
    """

    records: DataFrame
    clean_clients: DataFrame
    as_of: _dt.datetime = DEFAULT_AS_OF
    fence_method: str = "exact"
    tagged: DataFrame | None = None
    fence: dict = field(init=False)
    tagged_rows: DataFrame = field(init=False)

    def __post_init__(self):
        if self.tagged is not None:
            self.after_client_check = self.tagged
        else:
            self.after_client_check = tag_through_client_check(
                self.records, self.clean_clients, self.as_of)

        reaching_fence = self.after_client_check.where(F.col("reason").isNull())
        self.fence_input = reaching_fence
        fence_df = (exact_fence(reaching_fence, "amount") if self.fence_method == "exact"
                    else approx_fence(reaching_fence, "amount"))
        self.fence = fence_df.first().asDict()
        lower, upper = self.fence["lower"], self.fence["upper"]
        if lower is None:
            outside = F.lit(False)
        else:
            outside = (F.col("amount") < F.lit(float(lower))) | (F.col("amount") > F.lit(float(upper)))
        self.tagged_rows = self.after_client_check.withColumn(
            "reason", F.when(F.col("reason").isNull() & outside, F.lit("outlier"))
            .otherwise(F.col("reason")))

    @cached_property
    def _winners(self) -> DataFrame:
        return _first_purchases(self.tagged_rows.where(F.col("reason").isNull()))

    @property
    def clean(self) -> DataFrame:
        return self._winners.select(*PURCHASE_COLUMNS)

    def keep_winners(self) -> PurchaseCleaning:
        """Stage the first arrivals, so that tables and counters share one de-duplication."""
        self._winners = staged(self._winners)
        return self

    def fence_frame(self, spark) -> DataFrame:
        """The fence as a one-row DataFrame: n, q1, q3, iqr, lower, upper."""
        cols = ("n", "q1", "q3", "iqr", "lower", "upper")
        schema = "n bigint, q1 double, q3 double, iqr double, lower double, upper double"
        return spark.createDataFrame([tuple(self.fence[c] for c in cols)], schema)

    def rejected(self) -> DataFrame:
        failed = self.tagged_rows.where(F.col("reason").isNotNull())
        passing = _mark_kept(self.tagged_rows.where(F.col("reason").isNull()).drop("reason"),
                             self._winners)
        out = failed.unionByName(passing).where(F.col("reason").isNotNull())
        text = F.coalesce("purchase_id_text", F.col("purchase_id").cast("string"))
        return out.select("src_file", "src_line", text.alias("purchase_id"), "reason")

    def stats(self) -> DataFrame:
        return _counts(self.tagged_rows, self.clean, PURCHASE_REASONS)

    def orphans(self) -> DataFrame:
        """Purchase lines that reach the client check and fail it, per client id.

        These lines have not passed the outlier fence, so amounts may be absurdly large.
        """
        from tidemark.functions.money import sum_half_up
        rows = self.after_client_check.where(F.col("reason") == "invalid_client")
        return (rows.groupBy("client_id")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.when(F.max("amount") < _EXACT_BELOW, sum_half_up(
                         F.when(F.col("amount") < _EXACT_BELOW, F.col("amount"))))
                     .otherwise(F.sum("amount")).alias("amount_total"),
                     F.min("landed_at").alias("first_landed_at")))


def clean_clients(client_records: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The silver client table: one row per surviving client."""
    return ClientCleaning(client_records, as_of).clean


def clean_purchases(purchase_records: DataFrame, clean_clients_df: DataFrame,
                    as_of: _dt.datetime = DEFAULT_AS_OF, fence_method: str = "exact") -> DataFrame:
    """The silver purchase table: one row per surviving purchase."""
    return PurchaseCleaning(purchase_records, clean_clients_df, as_of, fence_method).clean
