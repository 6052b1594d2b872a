"""What customers bought and what they left in the cart, with the items' facts of that time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.functions.columns import epoch_ms_to_ts
from winback.operators.items import latest_item_properties
from winback.sources.events import CART, PURCHASE
from winback.sources.storage import shared_root

#: digits with an optional decimal mark, either sign, between optional blanks
PRICE = r"^ *[0-9]+([.,][0-9]+)? *\z"


def revenue_features(observed: DataFrame, labels: DataFrame, facts: DataFrame) -> DataFrame:
    """``revenue``, ``n_priced`` and ``n_unpriced`` of every labelled customer.

    Each purchase row in ``observed`` is one unit at the item's price in force at that moment.  ``facts`` is the
    change log of item properties.  Its prices are gathered into one short list per item, so
    the join keeps one row per purchase, however often a price changed.
    """
    prices = facts.where(F.col("property") == "price").groupBy("itemid").agg(
        F.collect_set(F.struct(epoch_ms_to_ts("timestamp").alias("since"), "value")).alias("prices")
    )
    sold = observed.where(F.col("event") == PURCHASE).select("visitorid", "itemid", "ts").join(prices, "itemid", "left")
    text = F.array_max(F.filter("prices", lambda p: p["since"] <= F.col("ts")))["value"]
    price = F.when(text.rlike(PRICE), F.translate(F.trim(text), ",", ".").cast("double"))
    totals = sold.select("visitorid", price.alias("price")).groupBy("visitorid").agg(
        F.sum("price").alias("revenue"), F.count("price").alias("n_priced"), F.count_if(F.col("price").isNull()).alias("n_unpriced")
    )
    return labels.select("visitorid").join(totals, "visitorid", "left").fillna({"revenue": 0.0, "n_priced": 0, "n_unpriced": 0})


def winback_offers(targets: DataFrame, observed: DataFrame, facts: DataFrame) -> DataFrame:
    """Items that the customers in ``targets`` left in the cart and can still buy.

    An item is left if no purchase of it happened at or after its latest cart addition.  ``facts`` is the change
    log of item properties up to the moment of the offer; only items available then are offered.
    """
    event = F.col("event")
    left = observed.where(event.isin(CART, PURCHASE)).groupBy("visitorid", "itemid").agg(
        F.max(F.when(event == CART, F.col("ts"))).alias("last_cart"), F.max(F.when(event == PURCHASE, F.col("ts"))).alias("bought")
    ).where(F.col("last_cart").isNotNull() & (F.col("bought").isNull() | (F.col("bought") < F.col("last_cart"))))
    shown = ("available", "title", "price")
    items = latest_item_properties(facts.where(F.col("property").isin(*shown))).groupBy("itemid").agg(
        *(F.max(F.when(F.col("property") == p, F.col("value"))).alias(p) for p in shown)
    ).where("available = '1'")
    return left.join(targets.select("visitorid", "priority", "segment"), "visitorid").join(items, "itemid").select(
        "visitorid", "itemid", "priority", "segment", "last_cart", "title", "price"
    )


#: items of one order that are paired in one piece of work, roughly
PART_ITEMS = 100


def basket_pairs(events: DataFrame, min_orders: int = 2, part_items: int = PART_ITEMS) -> DataFrame:
    """Pairs of different items that returning customers bought together in at least ``min_orders`` orders.

    An order is the set of items bought under one order id by one customer; returning customers have two or more.
    ``lift`` compares the orders with both items with what chance would give.  Only items that are themselves in enough
    orders are paired.  A large order is cut into parts, and every two parts meet as a row group of their own, so its
    pairs are spread over all tasks.
    """
    order = ["visitorid", "transactionid"]
    shared_root(events.sparkSession)  # checkpoints need the session's checkpoint directory
    bought = events.where((F.col("event") == PURCHASE) & F.col("transactionid").isNotNull()).select(*order, "itemid").distinct()
    orders = bought.groupBy(*order).agg(F.count(F.lit(1)).alias("n_items"))
    returning = orders.groupBy("visitorid").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    lines = bought.join(orders.join(returning, "visitorid", "left_semi"), order).checkpoint()
    n_all = lines.select(*order).distinct().agg(F.count(F.lit(1)).alias("n_all"))
    sold = lines.groupBy("itemid").agg(F.count(F.lit(1)).alias("n_sold")).where(F.col("n_sold") >= min_orders).checkpoint()

    parts = F.ceil(F.col("n_items") / part_items)
    placed = lines.join(sold, "itemid", "left_semi").select(
        *order, "itemid", F.pmod(F.xxhash64("itemid"), parts).alias("part"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"),
    ).select(*order, "itemid", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    first = placed.where("part = low").select(*order, "low", "high", F.col("itemid").alias("a"))
    second = placed.where("part = high").select(*order, "low", "high", F.col("itemid").alias("b"))
    met = first.join(second, [*order, "low", "high"]).where("low < high OR a < b")
    pairs = met.select("visitorid", F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b")).groupBy(
        "item_a", "item_b", "visitorid"
    ).agg(F.count(F.lit(1)).alias("n")).groupBy("item_a", "item_b").agg(
        F.sum("n").alias("n_orders"), F.count(F.lit(1)).alias("n_customers")
    ).where(F.col("n_orders") >= min_orders)
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("itemid").alias(f"item_{side}"), F.col("n_sold").alias(f"orders_{side}")), f"item_{side}")
    lift = F.col("n_orders").cast("double") * F.col("n_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.crossJoin(F.broadcast(n_all)).select(  # one row
        "item_a", "item_b", "n_orders", "n_customers", "orders_a", "orders_b", lift.alias("lift")
    )
