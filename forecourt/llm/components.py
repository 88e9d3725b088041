"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import sparing_disk
from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import IterationCheckpoint


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node id in its ``component``. The minimum nodes themselves are omitted.

    ``pairs_df`` has two id columns. Self-loops, duplicate edges and edge direction are ignored. Adjacency lists are
    never collected: each node's minimum neighbour is aggregated and joined back, and adaptive query execution splits
    joins skewed by high-degree nodes. The edge count never grows, and each iteration is checkpointed to shared storage.
    """
    src_col, dst_col = pairs_df.columns
    checkpoint = IterationCheckpoint("stars")
    edges_df = pairs_df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    with sparing_disk(pairs_df.sparkSession):
        edges_df = checkpoint.replace(
            edges_df.filter(F.col("high") != F.col("low")).distinct()
        )
        while not _is_star_forest(edges_df):
            edges_df = checkpoint.replace(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return lookup_join(edges_df, min_neighbour_df, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low")).toDF("high", "least")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges_df, min_neighbour_df, ["high"])
        .select(new_high, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").count() == 0
