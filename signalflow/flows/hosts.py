"""Host analysis on normalised flows: connected components, PageRank and behaviour clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.flows.normalization import normalize_flows
from signalflow.operators.graph import connected_components, page_rank
from signalflow.plans.lineage import materialize
from signalflow.sources.tables import read_table, upsert_results

BEHAVIOUR_FEATURES = ["flows", "bytes", "packets", "peers"]


def host_components(flows: DataFrame) -> DataFrame:
    """Group addresses into connected components; a small component indicates an isolated site."""
    return connected_components(_build_edges(flows)).withColumnRenamed("node", "addr")


def host_rank(flows: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute the PageRank of every address in the conversation graph."""
    return page_rank(_build_edges(flows), iterations).withColumnRenamed("node", "addr")


def aggregate_source_behaviour(flows: DataFrame) -> DataFrame:
    """Compute `BEHAVIOUR_FEATURES` per source address; null and negative counters count as 0."""
    by_source = flows.filter(F.col("src_addr").isNotNull()).groupBy("src_addr")
    return by_source.agg(
        F.count("*").alias("flows"),
        F.sum(F.greatest("bytes", F.lit(0))).alias("bytes"),
        F.sum(F.greatest("packets", F.lit(0))).alias("packets"),
        F.count_distinct("dst_addr").alias("peers"),
    )


def fit_centroids(
    features: DataFrame, clusters: int, seed: int = 1
) -> list[list[float]]:
    """Fit at most `clusters` k-means centroids to the log-scaled source features.

    Most sources appear only once or twice and have the same features, so identical points are
    deduplicated and weighted by their count.
    """
    weighted = features.groupBy(*BEHAVIOUR_FEATURES).count()
    points = materialize(
        weighted.withColumns({name: F.log1p(name) for name in BEHAVIOUR_FEATURES})
    )
    first_points = points.select(*BEHAVIOUR_FEATURES).take(clusters + 1)
    if len(first_points) <= clusters:
        return sorted(map(list, first_points))
    vectors = VectorAssembler(
        inputCols=BEHAVIOUR_FEATURES, outputCol="features"
    ).transform(points)
    model = KMeans(k=clusters, seed=seed, weightCol="count").fit(vectors)
    return sorted(centre.tolist() for centre in model.clusterCenters())


def assign_clusters(features: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the nearest centroid's `cluster_id` and `distance`; large distances indicate outliers."""

    def build_candidate(cluster_id: int, centre: list[float]) -> Column:
        sq_dist = sum(
            (F.log1p(name) - value) ** 2
            for name, value in zip(BEHAVIOUR_FEATURES, centre)
        )
        return F.struct(
            F.sqrt(sq_dist).alias("distance"), F.lit(cluster_id).alias("cluster_id")
        )

    candidates = F.array(
        *(build_candidate(i, centre) for i, centre in enumerate(centres))
    )
    nearest = F.array_min(
        candidates.cast("array<struct<distance double, cluster_id int>>")
    )
    assigned = features.withColumn("_nearest", nearest)
    return assigned.select(
        *features.columns, "_nearest.cluster_id", "_nearest.distance"
    )


def cluster_hosts(
    spark: SparkSession, source: str, centres: str, clusters: int = 8
) -> DataFrame:
    """Cluster source addresses by behaviour and write the fitted centroids to `centres`."""
    features = materialize(
        aggregate_source_behaviour(normalize_flows(read_table(spark, source)))
    )
    centroids = fit_centroids(features, clusters)
    exploded = F.posexplode(F.lit(centroids).cast("array<array<double>>"))
    centroids_df = spark.range(0, 1, numPartitions=1).select(
        exploded.alias("cluster_id", "centre")
    )
    upsert_results(centroids_df, centres, ["cluster_id"], overwrite=True)
    return assign_clusters(features, centroids)


def _build_edges(flows: DataFrame) -> DataFrame:
    return flows.select("src_addr", "dst_addr").dropna().toDF("src", "dst")
