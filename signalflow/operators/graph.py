"""Connected components and PageRank over edges with non-null `src` and `dst` columns.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalflow.functions.numbers import total
from signalflow.plans.lineage import (
    IterativeMaterializer,
    materialize,
    materialize_with_metrics,
)
from signalflow.plans.lookups import Lookup
from signalflow.plans.skew import Salting

LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest node in it) and `component_size`.

    The graph is contracted until no edges remain: each node merges into a leader, the first member
    of its neighbourhood in a new pseudo-random order. Each iteration removes a constant fraction
    of the nodes, so the iteration count grows with the logarithm of the graph's size rather than
    with its diameter.
    """
    materializer = IterativeMaterializer(edges.sparkSession)
    remaining_edges, _ = materializer.advance(_to_undirected(edges))
    leader_lookups = []
    for iteration in count():
        leader_lookups.append(
            Lookup.stored(_choose_leaders(remaining_edges, iteration))
        )
        remaining_edges, metrics = materializer.advance(
            _contract_graph(remaining_edges, leader_lookups[-1]), links=F.count("*")
        )
        if not metrics["links"]:
            break
    roots = leader_lookups.pop()
    for leaders in reversed(leader_lookups):
        roots = Lookup.stored(_replace_with_leaders(leaders.rows, "leader", roots))
    components = roots.rows.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return Lookup.stored(components).join_onto(roots.rows, ["leader"]).drop("leader")


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its `in_degree`, `out_degree` and PageRank `score`; scores sum to 1.

    Duplicate edges and self-loops are ignored. Dangling nodes distribute their score evenly over
    all nodes. Edges are partitioned once, with hot keys salted; iterations shuffle only the scores.
    """
    unique_edges = materialize(
        edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    )
    degrees, graph_metrics = materialize_with_metrics(
        _compute_degrees(unique_edges), nodes=F.count("*"), links=total("out_degree")
    )
    n_nodes = max(graph_metrics["nodes"], 1)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    salting = Salting.for_rows(
        unique_edges,
        ["src"],
        max(parallelism, graph_metrics["links"] // LINKS_PER_TASK),
    )

    def replicate_for_salted_join(df: DataFrame) -> DataFrame:
        return salting.replicate(df.withColumnRenamed("node", "src")).hint(
            "shuffle_hash"
        )

    salted_edges = (
        salting.spread(unique_edges)
        .repartition(salting.partitions, *salting.join_keys)
        .join(
            replicate_for_salted_join(degrees.select("node", "out_degree")),
            salting.join_keys,
        )
        .persist()
    )
    # Each score is a uniform base score plus the contributions from incoming edges.
    base_score = 1 / n_nodes
    inflows = degrees.select("node", F.lit(0.0).alias("inflow")).limit(0)
    materializer = IterativeMaterializer(edges.sparkSession)
    try:
        for _ in range(iterations):
            contribution = (
                damping * (base_score + F.zeroifnull("inflow")) / F.col("out_degree")
            )
            joined_df = salted_edges.join(
                replicate_for_salted_join(inflows), salting.join_keys, "left"
            )
            next_inflows = joined_df.groupBy(F.col("dst").alias("node")).agg(
                F.sum(contribution).alias("inflow")
            )
            inflows, metrics = materializer.advance(next_inflows, score=total("inflow"))
            base_score = (1 - metrics["score"]) / n_nodes
    finally:
        salted_edges.unpersist()
    score = base_score + F.zeroifnull("inflow")
    return degrees.join(inflows, "node", "left").select(
        *degrees.columns, score.alias("score")
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("src", "dst")).alias("incoming", "node")
    )
    return endpoints.groupBy("node").agg(
        F.sum("incoming").alias("in_degree"),
        F.sum(1 - F.col("incoming")).alias("out_degree"),
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose the leader that each node merges into.

    Two optimizations collapse star subgraphs, which a random order would only halve. Iteration 0
    orders nodes by value. In odd iterations, a node of degree 1 picks its neighbour; two adjacent
    degree-1 nodes just swap ids and merge in the next iteration.
    """
    src, dst = (
        F.struct(
            (F.xxhash64(F.lit(iteration), endpoint) if iteration else F.lit(0)).alias(
                "place"
            ),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("src", "dst")
    )
    candidates = edges.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias("node", "neighbour"),
        F.least(src, dst).alias("offer"),
    )
    leader = F.min("offer")["leader"]
    if iteration % 2:
        leader = F.when(F.count("*") == 1, F.min("neighbour")).otherwise(leader)
    return candidates.groupBy("node").agg(leader.alias("leader"))


def _contract_graph(edges: DataFrame, leaders: Lookup) -> DataFrame:
    relabelled_edges = _replace_with_leaders(
        _replace_with_leaders(edges, "src", leaders), "dst", leaders
    )
    return _to_undirected(relabelled_edges.filter(F.col("src") != F.col("dst")))


def _replace_with_leaders(df: DataFrame, column: str, leaders: Lookup) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    joined_df = leaders.renamed(column, "_leader").join_onto(df, [column])
    return joined_df.withColumn(column, F.coalesce("_leader", column)).select(
        *df.columns
    )
