"""Customer and basket reports on invented rows: hot keys, chains, huge orders and ties."""

import itertools
import random
from collections import Counter

from ordercraft.operators.sequence import carry_forward
from ordercraft.plans import baskets, customers

from .compare import rows_of
from .fixtures import D, frame, items, orders, ts, users


def test_city_at_purchase_equals_a_lookup_per_order(spark):
    """One buyer has most orders and most moves; times collide on purpose."""
    rng = random.Random(2)
    day = lambda: ts(f"2024-01-{rng.randint(1, 28):02d}")
    people = [(u, f"u{u}", "m@x", None, rng.choice(["Rome", None])) for u in range(1, 6)]
    moves = [(i, rng.choice([1, 1, 1, 2, 3, 9]), rng.choice(["Oslo", " oslo", "Bern", None]), day()) for i in range(300)]
    bought = [(i, rng.choice([1, 1, 1, 2, 4, 9]), None if i % 50 == 0 else day(), "x", D("1.00")) for i in range(500)]

    def city(user, at):
        home = {u[0]: u[4] for u in people}
        if at is None or user not in home:
            return None
        past = [(m[3], m[0], m[2]) for m in moves if m[1] == user and m[3] <= at]
        return max(past, key=lambda m: m[:2])[2] if past else home[user]

    found = customers.orders_with_city_at_purchase(
        orders(spark, bought), users(spark, people), frame(spark, "city_updates", moves))
    assert sorted((r["order_id"], r["city"] or "") for r in found.collect()) == [
        (o[0], city(o[1], o[2]) or "") for o in bought]


def test_carried_values_cross_partitions(spark):
    rows = [("a", i, f"v{i}" if i in (3, 40) else None) for i in range(100)] + [("b", 1, None), (None, 5, "n"), (None, 6, None)]
    df = spark.createDataFrame(rows, "g string, at int, v string")
    found = {(r["g"], r["at"]): r["last"] for r in carry_forward(df, ["g"], ["at"], "v", "last", num_partitions=9).collect()}
    assert found == {(g, at): "n" if g is None else None if g == "b" or at < 3 else "v3" if at < 40 else "v40"
                     for g, at, _ in rows}


def test_accounts_are_linked_through_chains_and_shared_values(spark):
    chain = [(i, f"name{i // 2}", f"mail{(i + 1) // 2}@x", None, None) for i in range(100, 150)]
    shared = [(i, f"other{i}", " Même@x " if i % 2 else " meme@X", None, None) for i in range(1000, 3000)]
    alone = [(1, None, None, None, None), (2, "", "  ", None, None), (3, " ", "", None, None), (4, "mail60@x", "y", None, None)]
    found = rows_of(customers.linked_accounts(users(spark, chain + shared + alone)))
    assert found == [(i, 100, 50) for i in range(100, 150)] + [(i, 1000, 2000) for i in range(1000, 3000)]
    assert customers.linked_accounts(users(spark, alone)).count() == 0


def test_equal_values_share_a_score(spark):
    bought = [(i, i % 7, ts("2024-03-01"), "completed", D("5.00")) for i in range(70)]
    bought += [(99, 8, ts("2024-03-02"), "COMPLETED ", None), (98, 9, None, "completed", D("1.00"))]
    found = {r["user_id"]: tuple(r)[1:] for r in customers.customer_rfm_scores(orders(spark, bought)).collect()}
    assert found[8] == (0, 1, D("0.00"), 5, 1, 1)
    assert {found[u] for u in range(7)} == {(1, 10, D("50.00"), 1, 1, 1)}
    assert customers.customer_rfm_scores(orders(spark, [])).count() == 0


def test_companions_equal_a_count_of_all_pairs(spark):
    """Also with one order that holds every product, which is paired in slices."""
    rng = random.Random(4)
    held = {o: {rng.randint(1, 30) for _ in range(rng.randint(1, 6))} for o in range(200)}
    held[500] = set(range(1, 2 * baskets.SLICE + 50))
    pairs = Counter(p for s in held.values() for p in itertools.permutations(s, 2))
    alone = Counter(p for s in held.values() for p in s)
    expected = {}
    for product in alone:
        best = sorted((-n, c) for (p, c), n in pairs.items() if p == product)[:5] if product < 40 else []
        for rank, (n, c) in enumerate(best, 1):
            expected[product, rank] = (c, -n, -n * len(held) / (alone[product] * alone[c]))
    lines = [(i, o, p, 1, D("1.00")) for i, (o, p) in enumerate((o, p) for o, s in held.items() for p in s)]
    found = baskets.products_bought_together(items(spark, lines + lines[:20])).collect()
    assert {(r["product_id"], r["rank"]): tuple(r)[2:] for r in found if r["product_id"] < 40} == expected
    assert len(found) == 5 * len(alone)


def test_companions_with_missing_ids_and_repeated_lines(spark):
    """Lines without an order count as one shared order, though not in the number of orders; missing products are left out."""
    held = [(1, 7), (1, 8), (1, 8), (1, None), (2, 7), (2, None), (None, 7), (None, 8), (None, 9), (3, None)]
    lines = [(i, o, p, 1, D("1.00")) for i, (o, p) in enumerate(held)]
    assert rows_of(baskets.products_bought_together(items(spark, lines))) == [
        (7, 1, 8, 2, 2 * 3 / (3 * 2)), (7, 2, 9, 1, 1 * 3 / (3 * 1)), (8, 1, 7, 2, 2 * 3 / (2 * 3)),
        (8, 2, 9, 1, 1 * 3 / (2 * 1)), (9, 1, 7, 1, 1 * 3 / (1 * 3)), (9, 2, 8, 1, 1 * 3 / (1 * 2))]
    assert baskets.products_bought_together(items(spark, [])).count() == 0
