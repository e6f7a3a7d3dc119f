"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sagebrush.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest member) of every node in ``edges``
    (``a``, ``b``, bigint).

    Each round a node takes the smallest label next to it, then its label's own label,
    so long chains shorten quickly.  Every round's labels are written out.
    """
    ways = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = materialize(ways.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                         .select("id", F.least("id", "near").alias("component")), "labels")
    while True:
        near = (ways.join(labels, ways["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
                .withColumnRenamed("a", "id"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                               F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        stepped = materialize(lower.join(jump, "component", "left").select(
            "id", "old", F.least("component", F.coalesce("next", "component")).alias("component")), "labels")
        labels = stepped.select("id", "component")
        if stepped.where("old != component").isEmpty():
            return labels
