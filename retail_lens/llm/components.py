"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .work_tables import WorkTables


def connected_components(edges: DataFrame, tables: WorkTables, name: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is its smallest node.

    Each round hands the smallest label around a node to the node and to the node it is labelled with,
    and then replaces every label by that node's own label, so few rounds suffice even for long paths.
    Labels only fall, and the loop ends with the first round that changes none.  Rounds are written to
    the shared folder.  Edges with a NULL end are ignored; no edges give no rows.
    """
    edges = edges.where("a <> b")
    both = tables.save(f"{name}_edges", edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = tables.save(f"{name}_0", both.groupBy(F.col("a").alias("node"))
                         .agg(F.least("node", F.min("b")).alias("label")))
    total, turn = None, 0
    while (now := labels.agg(F.sum(F.col("label").cast("decimal(20,0)"))).first()[0]) != total:
        total, turn = now, turn + 1
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = F.least("label", "near")
        handed = (labels.join(near, "node")
                  .select(F.explode(F.array(F.struct("node", lower.alias("label")),
                                            F.struct(F.col("label").alias("node"), lower.alias("label")))).alias("to"))
                  .groupBy("to.node").agg(F.min("to.label").alias("label")))
        handed = tables.save(f"{name}_{turn}_handed", handed)
        jump = handed.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = tables.save(f"{name}_{turn}", handed.join(jump, "label").select("node", F.col("next").alias("label")))
    return labels.select("node", F.col("label").alias("component"))
