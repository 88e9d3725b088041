"""Pointer-jumping traversal of chains in which every ``node`` has at most one ``successor``.

Chains can have any length, merge and contain cycles. Each iteration self-joins the pointer table,
multiplying the jump distance by ``STRIDE``, so a million links take ten iterations over a few integers
per node. Only the latest checkpoint is retained. Hot nodes, where chains merge or end, are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import salted_lookup_join
from forecourt.sources.scratch import IterationCheckpoint, materialize

STRIDE = 4


def compute_min_hops(nodes: DataFrame) -> DataFrame:
    """Compute the minimum ``n_hops`` from any ``is_start`` node to each reachable ``node``."""
    # Loop invariant: ``jump`` points ``span`` links ahead and every distance below ``span`` is known.
    state = nodes.select(
        "node",
        F.col("successor").alias("jump"),
        F.when(F.col("is_start"), F.lit(0).cast("bigint")).alias("n_hops"),
    )
    span = 1
    checkpoint = IterationCheckpoint("chain-hops")
    while True:
        state = checkpoint.replace(_propagate_hops(state, span))
        span *= STRIDE
        if state.filter(F.col("n_hops") == span - 1).isEmpty():
            return state.filter(F.col("n_hops").isNotNull()).select("node", "n_hops")


def _propagate_hops(state: DataFrame, span: int) -> DataFrame:
    # Nodes that point past the end of their chain have nothing left to propagate, so they skip the joins.
    active = state.filter(F.col("jump").isNotNull())
    finished = state.filter(F.col("jump").isNull())
    walks = active.withColumnsRenamed({"node": "stop_0", "jump": "stop_1"})
    jumps = active.select(F.col("node").alias("source"), F.col("jump").alias("target"))
    for step in range(1, STRIDE):
        # Finished walks use their start node as the join key to avoid skew from null keys.
        node = F.col(f"stop_{step}")
        joined = salted_lookup_join(
            walks.withColumn("source", F.coalesce(node, "stop_0")),
            jumps,
            ["source"],
            "left",
        )
        walks = joined.withColumn(
            f"stop_{step + 1}", F.when(node.isNotNull(), F.col("target"))
        ).drop(*jumps.columns)
    visited_nodes = F.posexplode(
        F.array(*(f"stop_{step}" for step in range(STRIDE)))
    ).alias("leg", "node")
    is_origin = F.col("leg") == 0
    return (
        walks.select(visited_nodes, "n_hops", F.col(f"stop_{STRIDE}").alias("jump"))
        .filter(is_origin | (F.col("node").isNotNull() & F.col("n_hops").isNotNull()))
        .unionByName(finished.withColumn("leg", F.lit(0)))
        .groupBy("node")
        .agg(
            F.max(F.when(is_origin, F.col("jump"))).alias("jump"),
            F.min(F.col("n_hops") + F.col("leg").cast("bigint") * span).alias("n_hops"),
        )
    )


def find_chain_ends(nodes: DataFrame) -> DataFrame:
    """Return the distinct node count ``n_nodes``, ``last_node`` and ``loops`` flag of the walk from each ``node``."""
    walks = _traverse_chains(nodes)
    acyclic_ends = walks.filter("ended").select(
        "node",
        (F.col("n_links") + 1).alias("n_nodes"),
        F.col("at").alias("last_node"),
        F.lit(False).alias("loops"),
    )

    # Every non-terminating walk has now entered its cycle, and those that started on it have covered all of it.
    cyclic_walks = walks.filter(~F.col("ended")).join(
        nodes.select("node", "successor"), "node"
    )
    cycle_nodes = cyclic_walks.select(
        F.col("at").alias("node"), F.lit(True).alias("on_loop")
    ).distinct()
    cyclic_walks = materialize(
        cyclic_walks.join(cycle_nodes, "node", "left"), "chain-loops"
    )
    on_cycle = cyclic_walks.filter("on_loop")
    cycle_lengths = on_cycle.groupBy("lowest").agg(F.count("*").alias("loop_length"))
    cycle_entries = salted_lookup_join(on_cycle, cycle_lengths, ["lowest"]).select(
        F.col("successor").alias("at"), F.col("node").alias("last_node"), "loop_length"
    )

    # Remove the cycle edges so that each walk terminates at its cycle entry node.
    tails = _traverse_chains(
        cyclic_walks.select(
            "node",
            F.when(F.col("on_loop").isNull(), F.col("successor")).alias("successor"),
        )
    )
    cyclic_ends = salted_lookup_join(tails, cycle_entries, ["at"]).select(
        "node",
        (F.col("n_links") + F.col("loop_length")).alias("n_nodes"),
        "last_node",
        F.lit(True).alias("loops"),
    )
    return acyclic_ends.unionByName(cyclic_ends)


def _traverse_chains(nodes: DataFrame) -> DataFrame:
    """Traverse from every node until the walk has ``ended`` or is known to be in a cycle.

    In the result, ``at`` is the node reached after ``n_links`` links, and ``lowest`` is the minimum ID of
    the nodes that the walk has advanced from.
    """
    walks = nodes.select(
        "node",
        F.coalesce("successor", "node").alias("at"),
        F.col("successor").isNotNull().cast("bigint").alias("n_links"),
        F.col("node").alias("lowest"),
        F.col("successor").isNull().alias("ended"),
    )
    span = 1
    checkpoint = IterationCheckpoint("chain-walks")
    while True:
        walks = checkpoint.replace(_extend_walks(walks))
        span *= STRIDE
        ended = F.col("ended")
        n_active, max_ended_length = walks.agg(
            F.count_if(~ended), F.max(F.when(ended, F.col("n_links")))
        ).first()
        # A longer terminating walk can exist only if there is one of every shorter length.
        more_may_end = max_ended_length == span - 1
        if n_active == 0 or (n_active <= span and not more_may_end):
            return walks


def _extend_walks(walks: DataFrame) -> DataFrame:
    jumps = walks.select(
        F.col("node").alias("at"),
        F.struct("at", "n_links", "lowest", "ended").alias("onward"),
    )
    extended = walks.filter(~F.col("ended"))
    for _ in range(1, STRIDE):
        extended = salted_lookup_join(extended, jumps, ["at"]).select(
            "node",
            "onward.at",
            (F.col("n_links") + F.col("onward.n_links")).alias("n_links"),
            F.least("lowest", "onward.lowest").alias("lowest"),
            "onward.ended",
        )
    return walks.filter("ended").unionByName(extended).hint("rebalance")
