"""Inputs at the edge of what reports and API replays accept."""

from tidemark.operators import reports
from tidemark.operators.cleaning import ClientCleaning, PurchaseCleaning

SUMMARY = ("client_id long, name string, email string, country string, total_achats double, "
           "panier_moyen double, nb_achats long")


def summary(spark, purchases=(3, 5, 0, 0, 0, 0, 0)):
    return spark.createDataFrame([(i, "n", "e", "c", 10.0 * n, 10.0, n) for i, n in enumerate(purchases, 1)],
                                 SUMMARY)


def test_means_of_client_figures_are_not_rounded(spark):
    row = reports.client_kpis(summary(spark)).first()
    assert (row.avg_spent, row.avg_orders) == (80 / 7, 8 / 7)
    empty = reports.client_kpis(summary(spark).where("false")).first()
    assert (empty.total_clients, empty.avg_spent, empty.avg_orders) == (0, None, None)


def test_orphans_with_an_absurd_amount(spark, hand_records):
    clients, purchases = hand_records
    row = purchases.first().asDict() | {"purchase_id": "77", "client_id": "999", "amount": "1e40"}
    purchases = purchases.unionByName(spark.createDataFrame([row], purchases.schema))
    orphans = PurchaseCleaning(purchases, ClientCleaning(clients).clean).orphans().collect()
    assert {r.client_id: r.amount_total for r in orphans}[999] == 1e40
