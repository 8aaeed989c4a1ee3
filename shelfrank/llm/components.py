"""Connected components of a graph given as a table of edges.

Every node repeatedly takes the smallest label among its neighbours, and the
label of its label, so a chain of any length closes in logarithmically many
steps.  Minima are aggregated before the shuffle, and each table is
checkpointed to the shared folder: both sides of every join are then plain
scans, which adaptive execution broadcasts when small and splits when one node
has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.session import ensure_checkpoint_dir


def _digest(labels: DataFrame):
    """One number that changes when any label does."""
    return labels.agg(F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()[0]


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) for each node of the edges; a component is named by its smallest node.

    Edges with a null end are ignored, repeated edges and loops do no harm,
    and no edges give no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("a"), F.col(b).alias("b"))
    links = ends.select(
        F.inline(F.array(
            F.struct(F.col("a").alias("source"), F.col("b").alias("node")),
            F.struct(F.col("b").alias("source"), F.col("a").alias("node")),
            F.struct(F.col("a").alias("source"), F.col("a").alias("node")),
            F.struct(F.col("b").alias("source"), F.col("b").alias("node")),
        ))
    ).distinct().checkpoint()
    labels = links.groupBy("node").agg(F.min("source").alias("component")).checkpoint()
    before = _digest(labels)
    while before is not None:
        known = labels.select(F.col("node").alias("source"), "component")
        labels = links.join(known, "source").groupBy("node").agg(F.min("component").alias("component")).checkpoint()
        after = _digest(labels)
        if after == before:
            break
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = labels.join(further, "component").select("node", F.col("further").alias("component")).checkpoint()
        before = _digest(labels)
    return labels


def linked_classes(items: DataFrame, links: DataFrame) -> DataFrame:
    """Classes of items under links that tasks have found in parts.

    ``items`` has (item, copies, first_id), one row each; ``links`` has any
    number of rows (item, links, leader): links found in one place, and another
    item that they lead to.  Adds links, the total; class, shared by all items
    that links join; and class_id, the smallest first_id in it.
    """
    totals = links.groupBy("item").agg(F.sum("links").alias("links"))
    classes = connected_components(links, "item", "leader").select(F.col("node").alias("item"), F.col("component").alias("class"))
    table = (
        items.select("item", "copies", "first_id").join(classes.join(totals, "item"), "item", "left")
        .withColumns({"links": F.coalesce("links", F.lit(0)), "class": F.coalesce("class", "item")}).checkpoint()
    )
    names = table.groupBy("class").agg(F.min("first_id").alias("class_id"))
    return table.join(names, "class").checkpoint()
