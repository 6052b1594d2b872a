"""Revenue and cart offers on a small made-up log."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from winback.functions.columns import ts_to_epoch_ms
from winback.operators import baskets

DAY = dt.datetime(2024, 3, 1)


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def facts(spark, rows):
    return spark.createDataFrame(
        [(ts_to_epoch_ms(at(h)), *rest) for h, *rest in rows], "timestamp bigint, itemid bigint, property string, value string"
    )


def events(spark, rows):
    return spark.createDataFrame([(at(h), *rest) for h, *rest in rows], "ts timestamp_ntz, visitorid bigint, event string, itemid bigint")


def test_purchases_take_the_price_in_force(spark):
    changes = facts(spark, [
        (0, 1, "price", "10.00"), (5, 1, "price", " 12,50 "), (5, 1, "price", " 12,50 "), (9, 1, "price", None),
        (0, 2, "price", "free"), (8, 3, "price", "7"), (0, 3, "title", "5"), (0, 4, "price", "3"), (0, 4, "price", "4\n"),
    ])
    log = events(spark, [
        (1, 1, "transaction", 1), (5, 1, "transaction", 1), (5, 1, "transaction", 1), (9, 1, "transaction", 1),
        (1, 2, "transaction", 2), (7, 2, "transaction", 3), (8, 2, "transaction", 3), (1, 2, "view", 1), (2, 2, "transaction", 4),
    ])
    cohort = spark.createDataFrame([(1,), (2,), (3,)], "visitorid bigint")
    found = {tuple(r) for r in baskets.revenue_features(log, cohort, changes).collect()}
    assert found == {(1, 35.0, 3, 1), (2, 7.0, 1, 3), (3, 0.0, 0, 0)}


@pytest.mark.parametrize("copies", [1, 2])
def test_offers_are_items_left_in_the_cart(spark, copies):
    changes = facts(spark, copies * [
        *((0, item, "available", "1") for item in (1, 2, 3)), (0, 4, "available", "1"), (1, 4, "available", "0"), (0, 1, "title", "Lamp"),
        (0, 1, "price", " 3,00"),
    ])
    log = events(spark, copies * [
        (1, 1, "addtocart", 1), (3, 1, "addtocart", 1), (2, 1, "transaction", 1),  # put back after buying one
        (1, 1, "addtocart", 2), (1, 1, "transaction", 2),  # bought at once
        (1, 1, "view", 3), (1, 1, "addtocart", 4), (1, 1, "addtocart", 5),  # only seen, sold out, unknown
        (1, 2, "addtocart", 3), (1, 9, "addtocart", 1),  # without facts to show, not a target
    ])
    targets = spark.createDataFrame([(1, "High", "Loyal"), (2, "Low", None)], "visitorid bigint, priority string, segment string")
    assert sorted(map(tuple, baskets.winback_offers(targets, log, changes).collect())) == [
        (1, 1, "High", "Loyal", at(3), "Lamp", " 3,00"), (2, 3, "Low", None, at(1), None, None),
    ]


def _pairs(rows, min_orders):
    """Frequent pairs counted one order at a time."""
    orders = defaultdict(set)
    for visitor, event, item, order in rows:
        if event == "transaction" and order is not None:
            orders[visitor, order].add(item)
    n = Counter(visitor for visitor, _ in orders)
    kept = {o: items for o, items in orders.items() if n[o[0]] > 1}
    sold = Counter(i for items in kept.values() for i in items)
    found = defaultdict(list)
    for (visitor, _), items in kept.items():
        for pair in combinations(sorted(items), 2):
            found[pair].append(visitor)
    return {
        (a, b): (len(v), len(set(v)), sold[a], sold[b], pytest.approx(len(v) * len(kept) / (sold[a] * sold[b])))
        for (a, b), v in found.items() if len(v) >= min_orders
    }


@pytest.mark.parametrize("part_items,min_orders", [(100, 2), (4, 2), (4, 3)])
def test_basket_pairs_equal_brute_force(spark, part_items, min_orders):
    draw = random.Random(5)
    rows = [(draw.randint(1, 8), draw.choice(["transaction", "transaction", "view", "Transaction"]), draw.randint(1, 15),
             draw.choice([None, 1, 2, 3])) for _ in range(400)]
    rows += [(9, "transaction", i, 1) for i in range(1, 40)] + [(9, "transaction", i, 2) for i in range(30, 60)]  # very large orders
    rows += [(10, "transaction", 1, 7), (10, "transaction", 2, 7)]  # a customer with one order
    events = spark.createDataFrame(rows * 2, "visitorid bigint, event string, itemid bigint, transactionid bigint")
    got = {(r.item_a, r.item_b): tuple(r)[2:] for r in baskets.basket_pairs(events, min_orders, part_items).collect()}
    assert got == _pairs(rows, min_orders)


def test_basket_pairs_of_an_empty_log(spark):
    events = spark.createDataFrame([], "visitorid bigint, event string, itemid bigint, transactionid bigint")
    assert baskets.basket_pairs(events).collect() == []
