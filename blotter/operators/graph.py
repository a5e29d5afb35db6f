"""Connected components of an undirected graph given as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts with the
smallest of itself and its neighbours, then repeatedly takes the smallest
label among its neighbours and jumps to its label's label.  Each round is a
few joins and aggregations; lineage is cut every round with a reliable
checkpoint, and the loop stops when a round changes no label.  Groups of
linked nodes are turned into star edges (every member to the group's
smallest member) rather than all pairs, so a group of n members costs n
edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(members: DataFrame, group_cols: Sequence[str], node: str = "node") -> DataFrame:
    """Edges (src, dst) linking every member of each group to the group's smallest member."""
    pairs = members.select(*group_cols, F.col(node).alias("src")).distinct()
    hubs = pairs.groupBy(*group_cols).agg(F.min("src").alias("dst"))
    return pairs.join(hubs, list(group_cols)).filter(F.col("src") != F.col("dst")).select("src", "dst")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (src, dst); label is the component's smallest node."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = (both.groupBy("src").agg(F.min("dst").alias("_m"))
              .select(F.col("src").alias("node"), F.least("src", "_m").alias("label"))
              .checkpoint())
    while True:  # labels only decrease, so a round without a change comes
        seen = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"),
                                                                               F.col("label").alias("cand"))
        proposed = (seen.unionByName(labels.select("node", F.col("label").alias("cand")))
                    .groupBy("node").agg(F.min("cand").alias("label")))
        hop = proposed.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        jumped = (proposed.join(hop, "label", "left")
                  .select("node", F.least("label", F.coalesce("_next", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "node")
                   .filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels
