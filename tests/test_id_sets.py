from tidemark.operators import cleaning, id_sets
from tidemark.operators.cleaning import ClientCleaning, PurchaseCleaning

IDS = [0, 1, 63, 64, 4095, 4096, -1, -64, -4097, 2**63 - 1, -2**63]


def test_membership_is_exact_for_all_ids(spark):
    ids = spark.createDataFrame([(i,) for i in [*IDS, 1, None]], "id long")
    asked = IDS + [2, 62, 65, 4097, -2, -65, 2**63 - 2, -2**63 + 1, None]
    rows = spark.createDataFrame([(i,) for i in asked], "k long")
    got = id_sets.with_membership(rows, "k", id_sets.id_set(ids, "id"), "known").collect()
    assert {r.k: r.known for r in got} == {i: i in IDS for i in asked} and len(got) == len(asked)


def test_purchases_meet_clients_without_a_shuffle(spark, hand_records, monkeypatch):
    clients, purchases = hand_records
    def cleaned():
        found = PurchaseCleaning(purchases, ClientCleaning(clients).clean)
        return sorted(map(str, found.clean.collect())), sorted(map(str, found.rejected().collect()))

    monkeypatch.setattr(id_sets, "MOST_BLOCKS", 0)  # every set is too large: lines are joined
    joined = cleaned()
    monkeypatch.undo()

    def no_join(*args):
        raise AssertionError("purchase lines were shuffled to their clients")

    monkeypatch.setattr(cleaning, "salted_join", no_join)
    assert cleaned() == joined


def test_marks_are_the_same_for_scattered_ids(spark, monkeypatch):
    ids = spark.createDataFrame([(i,) for i in [*IDS, 1]], "k long")
    rows = spark.createDataFrame([(i,) for i in [*IDS, 2, 2, None]], "k long")
    for blocks in (id_sets.MOST_BLOCKS, 0):
        monkeypatch.setattr(id_sets, "MOST_BLOCKS", blocks)
        got = id_sets.marked(rows, "k", ids, "found").collect()
        assert sorted(map(str, got)) == sorted(f"Row(k={i}, found={i in IDS})" for i in [*IDS, 2, 2, None])
