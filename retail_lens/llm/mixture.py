"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent, then normalised: 1 keeps the
natural mix, 0 makes all sources equal.  The exponent is found by bisection, either as the smallest
at which no source has to be repeated too often, or as the one at which the weights reach a target
entropy.  The mix is realised in epochs: every source is passed through in whole epochs, and a last
partial epoch takes a random permutation's first documents up to the source's token budget.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .work_tables import WorkTables, broadcast_if_small

#: Blocks into which a source's permuted documents are cut, by the leading bits of their key.
BLOCK_BITS = 12

#: Highest exponent: beyond it, sources but the largest have next to no weight, and powers of shares underflow.
LARGEST_EXPONENT = 64.0

#: Exponents tried in one pass over the source totals, and the number of passes.
_PROBES, _PASSES = 32, 5


def _bisect(totals: DataFrame, measure: Callable[[Column], Column], enough: Callable[[float], bool]) -> float:
    """Smallest exponent from 0 on at which ``measure`` is ``enough``, if it is from some exponent on.

    Each pass measures several exponents at once, so the totals of any number of sources stay in Spark.
    Raises ``ValueError`` if not even ``LARGEST_EXPONENT`` is enough.
    """
    def first_enough(tried: list[float]) -> int | None:
        found = totals.agg(*[measure(F.pow("share", F.lit(x))).alias(str(i)) for i, x in enumerate(tried)]).first()
        return next((i for i, value in enumerate(found) if value is None or enough(value)), None)

    tried = [0.0, 1.0]
    while tried[-1] < LARGEST_EXPONENT:
        tried.append(tried[-1] * 2)
    first = first_enough(tried)
    if first is None:
        raise ValueError("no weights of these sources reach the target")
    for _ in range(_PASSES):
        if first == 0:
            return tried[0]
        low, high = tried[first - 1], tried[first]
        tried = [low + (high - low) * i / _PROBES for i in range(1, _PROBES)] + [high]
        tried.insert(0, low)
        first = first_enough(tried)
    return tried[first]


def mixing_plan(sizes: DataFrame, tables: WorkTables, *, max_repeats: float | None = 2.0,
                target_entropy: float | None = None) -> DataFrame:
    """How often each source is used: ``(source, tokens, weight, repeats, epochs, last_key)``.

    ``sizes`` has a row ``(source, tokens, key)`` per document, with ``key`` its random place in the
    source's permutation.  The budget is the smallest that uses every document at least once.  A
    document is used ``epochs`` times, and once more if its key is at most ``last_key`` (NULL: none).
    A ``target_entropy`` that no weights reach raises ``ValueError``.
    """
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    totals = tables.save("totals", totals)
    everything = totals.agg(F.sum("tokens")).first()[0] or 1
    totals = totals.withColumn("share", F.col("tokens") / everything)
    if target_entropy is None:
        repeats = lambda w: F.max(w / F.col("share")) / F.min(w / F.col("share"))  # of the most and least repeated
        exponent = _bisect(totals, repeats, lambda r: r <= max_repeats * (1 + 1e-9))
    else:
        entropy = lambda w: F.log(F.sum(w)) - F.sum(w * F.log(w)) / F.sum(w)
        exponent = _bisect(totals, entropy, lambda h: h <= target_entropy)
    power = F.pow("share", F.lit(exponent))
    least, whole = totals.agg(F.min(power / F.col("share")), F.sum(power)).first()
    plan = totals.select("source", "tokens", (power / (whole or 1)).alias("weight"),
                         F.round(power / F.col("share") / (least or 1), 9).alias("repeats"))
    plan = plan.withColumn("epochs", F.floor("repeats")).withColumn(
        "budget", (F.col("repeats") - F.col("epochs")) * F.col("tokens"))

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    block = F.shiftrightunsigned("key", 64 - BLOCK_BITS)
    blocks = sizes.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("tokens"))
    order = Window.partitionBy("source").orderBy("block")
    before = F.sum("tokens").over(order) - F.col("tokens")
    blocks = blocks.select("source", "block", before.alias("before"), (before + F.col("tokens")).alias("upto"))
    cut = tables.save("cut", blocks.join(F.broadcast(plan), same(blocks, plan)).where("before < budget and budget <= upto")
                      .select(blocks["source"], "block", "before", "budget"))
    edge = sizes.withColumn("block", block)
    edge = edge.join(F.broadcast(cut), same(edge, cut) & (edge["block"] == cut["block"])).select(
        edge["source"], "key", "tokens", "before", "budget")
    place = F.col("key").bitwiseXOR(F.lit(-2**63))  # keys in the order of their leading bits
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy("source").orderBy(place))
    last = (edge.select("source", place.alias("place"), upto.alias("upto"), "tokens", "budget")
            .where(F.col("upto") - F.col("tokens") / 2 <= F.col("budget")).groupBy("source").agg(F.max("place").alias("place")))
    start = cut.select("source", F.shiftleft("block", 64 - BLOCK_BITS).bitwiseXOR(F.lit(-2**63)).alias("start"))
    last = start.join(last.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("s"), F.coalesce("place", F.col("start") - 1).alias("last_key"))
    return tables.save("plan", plan.join(last, F.col("source").eqNullSafe(F.col("s")), "left")
                       .select("source", "tokens", "weight", "repeats", "epochs", "last_key"))


def mix_sources(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                max_repeats: float | None = 2.0, target_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """Documents as often as the target mix uses them, with ``epoch`` (from 0) and ``mix_order``.

    Sorting by ``mix_order`` (0 to 1) gives a training order in which any long stretch has about the
    target weights and each source is permuted anew in every epoch.  Tokens are counted as runs of
    visible characters.  Every document is used at least once.

    A NULL source is a source of its own; NULL and empty texts have no tokens and are used once per
    whole epoch.  Rows with equal ids and texts are used equally often.  Input columns named
    ``epoch`` or ``mix_order`` give way.
    """
    tables = WorkTables(docs.sparkSession, "mix_sources")
    columns = [c for c in docs.columns if c.lower() not in ("epoch", "mix_order")]
    key = F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), F.col(f"`{source}`"))
    tokens = F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"\S++")), F.lit(0)).cast("bigint")
    sizes = tables.save("sizes", docs.select(F.col(f"`{source}`").alias("source"), tokens.alias("tokens"), key.alias("key")))
    plan = mixing_plan(sizes, tables, max_repeats=max_repeats, target_entropy=target_entropy)
    plan = broadcast_if_small(plan.select(*[F.col(c).alias(f"__{c}") for c in ("source", "epochs", "last_key", "repeats")]))
    place = key.bitwiseXOR(F.lit(-2**63))
    epochs = F.coalesce("__epochs", F.lit(1))
    uses = (epochs + F.when(place <= F.col("__last_key"), 1).otherwise(0)).cast("int")
    used = (docs.select(*[F.col(f"`{c}`") for c in columns])
            .join(plan, F.col(f"`{source}`").eqNullSafe(F.col("__source")), "left")
            .withColumn("__epoch", F.explode(F.sequence(F.lit(0), uses - 1))))
    whole = F.shiftrightunsigned(F.xxhash64(F.col("__epoch"), key), 11) / 2.0**53
    within = F.when(F.col("__epoch") < epochs, whole).otherwise(F.shiftrightunsigned(key, 11) / 2.0**53)
    order = F.least(F.lit(1.0), (F.col("__epoch") + within) / F.coalesce("__repeats", F.lit(1.0)))
    return used.select(*[F.col(f"`{c}`") for c in columns], F.col("__epoch").alias("epoch"), order.alias("mix_order"))
