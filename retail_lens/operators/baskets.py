"""Market-basket analysis: frequent SKU pairs and co-purchase components.

Pair counting follows the Apriori rule: a pair can only reach a support
threshold if both of its SKUs reach it alone, so baskets are first pruned to
frequent SKUs and only pairs among those are formed.  The number of frequent
SKUs is bounded by (basket items) / threshold, independent of how many
orders there are, and pairs are formed by a self-join on the order key, which
adaptive execution splits when one order is very large.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lens.session import ensure_checkpoint_dir


def baskets(lines: DataFrame, order_id: str = "order_id", item: str = "sku_id") -> DataFrame:
    """Distinct ``(order_id, sku_id)`` pairs with non-NULL SKU."""
    return (lines.where(F.col(item).isNotNull() & F.col(order_id).isNotNull())
            .select(F.col(order_id).alias("order_id"), F.col(item).alias("sku_id")).distinct())


def item_support(b: DataFrame) -> DataFrame:
    """Baskets holding each SKU: ``(sku_id, orders)``."""
    return b.groupBy("sku_id").agg(F.count("*").alias("orders"))


def pair_counts(b: DataFrame, min_orders) -> DataFrame:
    """Pairs ``sku_a < sku_b`` held by at least ``min_orders`` baskets: ``(sku_a, sku_b, orders)``."""
    support = item_support(b)
    frequent = support.where(F.col("orders") >= min_orders).select("sku_id")
    # The frequent SKUs number at most (basket items) / threshold and never
    # more than the catalog.  No hint here: adaptive execution measures the
    # materialised list and broadcasts it when small (so a SKU on a tenth of
    # the baskets never piles into one partition), else keeps the shuffle
    # join with skew splitting.  An explicit count would recompute the baskets.
    pruned = b.join(frequent, "sku_id", "left_semi")
    left = pruned.select("order_id", F.col("sku_id").alias("sku_a"))
    right = pruned.select("order_id", F.col("sku_id").alias("sku_b"))
    pairs = left.join(right, "order_id").where(F.col("sku_a") < F.col("sku_b"))
    return (pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders"))
            .where(F.col("orders") >= min_orders))


def frequent_pairs(lines: DataFrame, min_orders: int = 3, min_support: float = 0.0005) -> DataFrame:
    """Pairs bought together in at least ``max(min_orders, min_support * n)`` orders.

    ``n`` counts every order id.  Support and both confidences are relative
    to baskets; the threshold is a scalar subquery of the same plan.
    """
    n = lines.where(F.col("order_id").isNotNull()).agg(F.count_distinct("order_id")).scalar()
    b = baskets(lines)
    threshold = F.greatest(F.lit(min_orders).cast("double"), F.lit(min_support) * n)
    counts = pair_counts(b, threshold)
    support = item_support(b)
    sa = support.select(F.col("sku_id").alias("sku_a"), F.col("orders").alias("orders_a"))
    sb = support.select(F.col("sku_id").alias("sku_b"), F.col("orders").alias("orders_b"))
    return (counts.join(sa, "sku_a").join(sb, "sku_b")
            .select("sku_a", "sku_b", F.col("orders").cast("bigint").alias("orders"),
                    (F.col("orders") / n).cast("double").alias("support"),
                    (F.col("orders") / F.col("orders_a")).cast("double").alias("confidence_ab"),
                    (F.col("orders") / F.col("orders_b")).cast("double").alias("confidence_ba")))


#: Customers whose products a task compares at a time, so that its memory stays the same however many there are.
CUSTOMERS_PER_TASK = 5000


def deal_by_customer(rows: DataFrame, customers: int) -> DataFrame:
    """``rows`` dealt by ``user_id``, with at most some ``CUSTOMERS_PER_TASK`` of the ``customers`` to a task."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, customers // CUSTOMERS_PER_TASK), "user_id")


def recommend_skus(lines: DataFrame, pairs: DataFrame, n: int = 10) -> DataFrame:
    """Per customer, the ``n`` SKUs that most often share a basket with one they own.

    ``pairs`` are those of ``frequent_pairs``.  The score of a SKU is the highest confidence from an
    owned SKU, ``because_sku`` (ties to the smaller id).  Only owned SKUs are shuffled: pairs are few,
    since their support bounds their number whatever the number of orders, so they are sent to the
    customers, and all that is offered to a customer is compared where it arises.
    Returns ``(user_id, rank, sku_id, score, because_sku)``.
    """
    def rule(owned: str, offered: str, confidence: str):
        return F.struct(F.col(owned).alias("because_sku"), F.col(offered).alias("sku_id"), F.col(confidence).alias("score"))

    ensure_checkpoint_dir(lines.sparkSession)
    best_first = Window.partitionBy("sku_id").orderBy(F.desc("score"), "because_sku")
    rules = (pairs.select(F.inline(F.array(rule("sku_a", "sku_b", "confidence_ab"), rule("sku_b", "sku_a", "confidence_ba"))))
             .withColumn("place", F.row_number().over(best_first)).checkpoint())
    offers = rules.groupBy(F.col("because_sku").alias("owned_sku")).agg(F.collect_list(F.struct("sku_id", "place")).alias("offers"))
    customers = lines.agg(F.approx_count_distinct("user_id")).first()[0]
    owned = (lines.where(F.col("user_id").isNotNull() & F.col("sku_id").isNotNull())
             .select("user_id", F.col("sku_id").alias("owned_sku")).distinct())
    # An owned SKU takes part at place 0, before every reason to offer it.
    itself = F.array(F.struct(F.col("owned_sku").alias("sku_id"), F.lit(0).alias("place")))
    new = (deal_by_customer(owned, customers).join(F.broadcast(offers), "owned_sku", "left")
           .select("user_id", F.inline(F.concat(itself, F.coalesce("offers", F.array().cast("array<struct<sku_id:string,place:int>>")))))
           .groupBy("user_id", "sku_id").agg(F.min("place").alias("place")).where("place > 0"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "sku_id")
    return (new.join(F.broadcast(rules), ["sku_id", "place"])
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("user_id", "rank", "sku_id", "score", "because_sku"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node reachable from it.

    Iterative minimum-label propagation with pointer jumping: each round a
    node takes the smallest label among itself and its neighbours, then the
    label of its label.  Labels only decrease, so the loop stops when a round
    changes nothing.  Every round is checkpointed to the shared folder to
    keep the lineage short.  Returns ``(node, component)``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))).distinct()
    both = both.checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    changed = 1
    while changed:
        via_edges = (both.join(labels.withColumnRenamed("node", "b").withColumnRenamed("label", "nl"), "b")
                     .groupBy(F.col("a").alias("node")).agg(F.min("nl").alias("nl")))
        stepped = (labels.join(via_edges, "node", "left")
                   .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jumped = (stepped.join(stepped.select(F.col("node").alias("label"), F.col("label").alias("ll")),
                               "label", "left")
                  .select("node", F.least("label", F.coalesce("ll", "label")).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
    return labels.select("node", F.col("label").alias("component"))


def co_purchase_components(lines: DataFrame, exclude: list[str], min_orders: int = 3) -> DataFrame:
    """Connected components of the co-purchase graph.

    Nodes are the distinct SKUs except ``exclude``; two SKUs are joined by
    an edge when at least ``min_orders`` orders hold both (lines of excluded
    SKUs ignored).  Returns ``(sku_id, component, size)``.
    """
    kept = lines.where(~F.col("sku_id").isin(exclude))
    b = baskets(kept)
    nodes = b.select(F.col("sku_id").alias("node")).distinct()
    edges = pair_counts(b, F.lit(min_orders)).select(F.col("sku_a").alias("src"), F.col("sku_b").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count("*").cast("bigint").alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("sku_id"), "component", "size")


def count_followers(histories: Iterator[pa.RecordBatch], tried: dict[tuple[int, ...], list[int]], width: int) -> Iterator[pa.RecordBatch]:
    """How many customers show each pattern of ``tried`` followed by each of its products.

    ``histories`` has a row per customer with the lists ``products``, numbers below ``width``, and ``days``.  A pattern is followed
    from product to product, keeping the customers who show it and the earliest day on which each of
    them completed it.  Returns ``(pattern, product, customers)``, patterns by their place in ``tried``.
    """
    steps = defaultdict(set)
    for pattern in tried:
        for i, product in enumerate(pattern):
            steps[pattern[:i]].add(product)
    counts = {pattern: np.zeros(len(products), np.int64) for pattern, products in tried.items()}
    for batch in histories:
        products, days = batch.column("products"), batch.column("days")
        owner = np.repeat(np.arange(len(batch)), products.value_lengths())
        dates, day = np.unique(days.flatten(), return_inverse=True)
        bought = np.sort((owner * width + products.flatten().to_numpy()) * len(dates) + day)
        last = np.full(len(batch) * width, -1, np.int32)
        last[bought // len(dates)] = bought % len(dates)  # in order of days, so the last one stays
        last = last.reshape(len(batch), width)
        reached = [((), np.arange(len(batch)), np.full(len(batch), -1, np.int32))]
        while reached:
            pattern, who, since = reached.pop()
            if pattern in tried:
                counts[pattern] += np.count_nonzero(last[who][:, tried[pattern]] > since[:, None], axis=0)
            for product in steps.get(pattern, ()):
                again = last[who, product] > since
                buyers = who[again]
                following = np.searchsorted(bought, (buyers * width + product) * len(dates) + since[again], side="right")
                reached.append(((*pattern, product), buyers, (bought[following] % len(dates)).astype(np.int32)))
    yield pa.RecordBatch.from_pydict({
        "pattern": np.repeat(np.arange(len(tried), dtype=np.int32), [len(products) for products in tried.values()]),
        "product": np.concatenate([np.asarray(products, np.int32) for products in tried.values()]),
        "customers": np.concatenate(list(counts.values()))})


def follow_up_patterns(lines: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Products bought one after another on different dates by at least ``min_support`` of all customers.

    Patterns have two or more different products and any length.  Products that too few customers bought are
    dropped first, since no pattern can hold them; few products are left, so a customer's history is
    small even if their account is on a large part of all lines.  Patterns then grow by one product at a
    time.  A product is tried behind a pattern only if it also follows the pattern without its first
    product, which at least as many customers show.  Tasks count over their own customers and only counts
    are shuffled.  How many patterns there are depends on the support and not on the number of customers,
    so they are kept on the driver.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    bought = (lines.dropna(subset=["user_id", "order_datetime", "sku_id"])
              .select("user_id", F.unix_date(F.to_date("order_datetime")).alias("day"), "sku_id"))
    customers = bought.agg(F.count_distinct("user_id")).first()[0]
    enough = F.col("customers") >= min_support * customers
    frequent = bought.groupBy("sku_id").agg(F.count_distinct("user_id").alias("customers")).where(enough).collect()
    skus = [row.sku_id for row in frequent]
    products = spark.createDataFrame(list(enumerate(skus)), "product int, sku_id string")
    purchases = bought.join(F.broadcast(products), "sku_id").select("user_id", "product", "day").distinct()
    histories = (deal_by_customer(purchases, customers).groupBy("user_id")
                 .agg(F.collect_list("product").alias("products"), F.collect_list("day").alias("days"))
                 .select("products", "days").checkpoint())

    shown = {(product,): row.customers for product, row in enumerate(frequent)}
    followers = {(): list(range(len(skus)))}
    longest = list(shown)
    while longest:
        tried = {pattern: [p for p in followers.get(pattern[1:], ()) if p != pattern[0]] for pattern in longest}
        tried = {pattern: products for pattern, products in tried.items() if products}
        longest = []
        if tried:
            counts = histories.mapInArrow(partial(count_followers, tried=tried, width=len(skus)), "pattern int, product int, customers bigint")
            patterns = list(tried)
            for row in counts.groupBy("pattern", "product").agg(F.sum("customers").alias("customers")).where(enough).collect():
                before = patterns[row.pattern]
                followers.setdefault(before, []).append(row.product)
                longest.append((*before, row.product))
                shown[longest[-1]] = row.customers
    rows = [(" > ".join(skus[p] for p in pattern), len(pattern), n, n / shown[pattern[:-1]])
            for pattern, n in shown.items() if len(pattern) > 1]
    return spark.createDataFrame(rows, "pattern string, length int, customers bigint, follow_share double")
