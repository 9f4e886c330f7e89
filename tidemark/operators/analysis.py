"""Deeper cuts of the clean purchases: client retention, a sales cube and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import mean_half_up, money_sum, round_money
from tidemark.functions.text import month_key
from tidemark.tables import staged

LARGEST = 4  # baskets whose products are not paired
CUBE_COLUMNS = ("country", "product", "mois")


def client_cohorts(purchases: DataFrame) -> DataFrame:
    """How many clients of each first-purchase month buy again in later months, and for how much.

    One row per cohort and month with purchases. Purchases are first summed per client
    and month, so a very active client is a few rows by the time clients are grouped.
    """
    month = F.year("date_purchase") * 12 + F.month("date_purchase")
    monthly = purchases.groupBy("client_id", month_key("date_purchase").alias("mois"),
                                month.alias("_month")).agg(
        money_sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    first = F.min(F.struct("_month", "mois")).over(Window.partitionBy("client_id"))
    cohorts = monthly.withColumn("_first", first).groupBy(
        F.col("_first.mois").alias("cohort"),
        (F.col("_month") - F.col("_first._month")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("clients"), F.sum("_n").alias("nb_achats"), F.sum("_sum").alias("_ca"))
    # Every client of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("clients"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "clients",
        (F.col("clients") / F.col("cohort_size")).alias("retention"), "nb_achats",
        round_money("_ca").alias("chiffre_affaires"))


def sales_cube(clients: DataFrame, purchases: DataFrame) -> DataFrame:
    """Revenue, mean basket, purchases and buyers for all subsets of country, product and month.

    ``level`` names the columns of the subset; the others hold empty text. Purchases
    are summed per client, product and month before they meet the client's country. A client has one country, so buyers
    add up over countries, and a cell is one buyer of its product and month. Only buyers of a product, of a month and
    of anything are told apart by their ids.
    """
    cells = staged(purchases.groupBy("client_id", "product", month_key("date_purchase").alias("mois")).agg(
        money_sum("amount").alias("_ca"), F.count(F.lit(1)).alias("nb_achats"))
        .join(clients.select("client_id", "country"), "client_id"))

    def of_levels(rows: DataFrame, levels: list[tuple[str, ...]], *measures: Column) -> DataFrame:
        """Each row once per level (the columns that it keeps), alone and together with all other countries."""
        kept = F.explode(F.array(*[F.struct(*[F.lit(c in (*level, *country)).alias(c) for c in CUBE_COLUMNS])
                                   for level in levels for country in (("country",), ())]))
        rows = rows.withColumn("_kept", kept)
        texts = [F.when(F.col(f"_kept.{c}"), F.col(c) if c in rows.columns else F.lit("")).otherwise("").alias(c)
                 for c in CUBE_COLUMNS]
        return rows.select("_kept", *texts, *measures)

    no_sums = F.lit(0).cast(cells.schema["_ca"].dataType).alias("_ca"), F.lit(0).cast("long").alias("nb_achats")
    one, none = F.lit(1).alias("nb_clients"), F.lit(0).alias("nb_clients")
    rows = of_levels(cells, [("product", "mois")], "_ca", "nb_achats", one).unionByName(
        of_levels(cells, [("product",), ("mois",), ()], "_ca", "nb_achats", none))
    for level in (("product",), ("mois",), ()):
        buyers = cells.select("client_id", "country", *level).distinct()
        rows = rows.unionByName(of_levels(buyers, [level], *no_sums, one))
    cube = rows.groupBy("_kept", *CUBE_COLUMNS).agg(
        *[F.sum(c).alias(c) for c in ("_ca", "nb_achats", "nb_clients")])
    level = F.concat_ws("+", *[F.when(F.col(f"_kept.{c}"), F.lit(c)) for c in CUBE_COLUMNS])
    return cube.select(
        F.when(level == "", "total").otherwise(level).alias("level"), *CUBE_COLUMNS,
        round_money("_ca").alias("chiffre_affaires"),
        mean_half_up("_ca", "nb_achats").alias("panier_moyen"), "nb_achats", "nb_clients")


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """``(clients, id, other_id)``: every two products of each basket once, the smaller id first; ``ids`` are sorted."""
    return (baskets.select("clients", "ids", F.posexplode("ids").alias("place", "id"))
            .select("clients", "id",
                    F.explode(F.slice("ids", F.col("place") + 2, F.size("ids"))).alias("other_id")))


def also_bought(purchases: DataFrame, n: int = 10) -> DataFrame:
    """For each product, the ``n`` others that most of its buyers also bought, best first.

    Clients with exactly the same set of products count together as one basket with a weight. Products are paired by
    number, and each two of them once, because pairs by far outnumber purchases. The ``LARGEST`` baskets may
    hold nearly every product, so their products are never paired: each product notes in ``mask`` which of them hold it,
    which tells how many of their clients two products share. A partner from these baskets alone can only be among the
    best ``n`` if it is among the best for the product's mask, and there are few masks.
    """
    bought = staged(purchases.select("client_id", "product").distinct())
    numbers = staged(bought.select("product").distinct().withColumn("id", F.monotonically_increasing_id()))
    baskets = staged(bought.join(numbers, "product").groupBy("client_id")
                     .agg(F.sort_array(F.collect_list("id")).alias("ids"))
                     .groupBy("ids").agg(F.count(F.lit(1)).alias("clients"))
                     .withColumn("basket", F.monotonically_increasing_id()))
    largest = (baskets.select("basket", "clients", F.size("ids").alias("size"))
               .orderBy(F.desc("size"), "basket").limit(LARGEST).collect())
    bit = F.lit(0)
    for i, b in enumerate(largest):
        bit = F.when(F.col("basket") == b.basket, 1 << i).otherwise(bit)

    def in_both(mask: Column, other: Column) -> Column:
        return sum((F.when(mask.bitwiseAND(other).bitwiseAND(F.lit(1 << i)) > 0, b.clients).otherwise(0)
                    for i, b in enumerate(largest)), F.lit(0).cast("long"))

    rows = baskets.withColumn("bit", bit)
    products = staged(rows.select("clients", "bit", F.explode("ids").alias("id")).groupBy("id")
                      .agg(F.sum("clients").alias("buyers"), F.sum("bit").cast("int").alias("mask")).join(numbers, "id"))
    others = products.withColumnsRenamed({c: f"other_{c}" for c in products.columns})
    order = F.desc("shared_clients"), F.desc("other_buyers"), F.col("other_product")

    by_mask = (others.withColumn("mask", F.explode(F.sequence(F.lit(1), F.lit((1 << LARGEST) - 1))))
               .withColumn("shared_clients", in_both(F.col("mask"), F.col("other_mask"))).where("shared_clients > 0")
               .withColumn("place", F.row_number().over(Window.partitionBy("mask").orderBy(*order)))
               .where(F.col("place") <= n + 1))  # one of them may be the product itself
    pairs = (basket_pairs(rows.where("bit = 0"))
             .unionByName(products.join(by_mask, "mask").where("id <> other_id").select(
                 F.lit(0).alias("clients"), F.least("id", "other_id").alias("id"),
                 F.greatest("id", "other_id").alias("other_id")))
             .groupBy("id", "other_id").agg(F.sum("clients").alias("clients")))
    either = F.inline(F.array(F.struct("id", "other_id"), F.struct(F.col("other_id").alias("id"),
                                                                   F.col("id").alias("other_id"))))
    best = Window.partitionBy("id").orderBy(*order)
    return (pairs.select("clients", either).join(products, "id").join(others, "other_id")
            .withColumn("shared_clients", F.col("clients") + in_both(F.col("mask"), F.col("other_mask")))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("product", "rank", "other_product", "shared_clients",
                    (F.col("shared_clients") / F.col("buyers")).alias("share")))
