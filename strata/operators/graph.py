"""Connected components of an undirected graph given as an edge list.

Min-label propagation with pointer jumping: every vertex starts with its own id as label, takes
the smallest label among itself and its neighbours, then the label of its label. Each round is a
join and an aggregation, and the labels are checkpointed every round so the plan stays short.
The number of rounds grows with the logarithm of the component diameter in practice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .joins import left_join


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(vertex, component)``: the component is the smallest vertex id connected to it.

    ``vertices`` has a column ``vertex``; ``edges`` has ``src`` and ``dst`` (either direction).
    Vertices without edges are their own component.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.where(F.col("src") != F.col("dst")).distinct())
    labels = materialize(vertices.select("vertex").distinct().withColumn("label", F.col("vertex")))
    while True:
        # Each vertex offers its label to its neighbours.
        offered = left_join(both, labels.select(F.col("vertex").alias("_v"), F.col("label").alias("_l")),
                            F.col("src"), F.col("_v"))
        offers = offered.select(F.col("dst").alias("vertex"), F.col("_l").alias("label"))
        merged = labels.unionByName(offers).groupBy("vertex").agg(F.min("label").alias("label"))
        # Pointer jumping: adopt the (stored) label of one's label.
        parent = labels.select(F.col("vertex").alias("_pv"), F.col("label").alias("_pl"))
        jumped = left_join(merged, parent, F.col("label"), F.col("_pv"))
        new_labels = materialize(jumped.select("vertex", F.least("label", F.coalesce("_pl", "label")).alias("label")))
        changed = (new_labels.join(labels.select(F.col("vertex").alias("_ov"), F.col("label").alias("_ol")),
                                   F.col("vertex") == F.col("_ov"))
                   .where(F.col("label") != F.col("_ol")).limit(1).count())
        labels = new_labels
        if changed == 0:
            break
    return labels.select("vertex", F.col("label").alias("component"))
