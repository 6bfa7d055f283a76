"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage reads the previous stage's Parquet output, so losing an executor recomputes at most
part of one stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from signalflow.llm import decontamination, jaccard_join, mixing, quality, sharding
from signalflow.llm.columns import in_fold
from signalflow.llm.queries import MIX, QUALITY_FOLD, SHARDS, SOURCE_WEIGHTS
from signalflow.llm.tables import load
from signalflow.plans.lineage import IterativeMaterializer, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    labels = load(spark, sf_dir, "labels").filter(~in_fold(*QUALITY_FOLD))
    model = quality.fit_quality_model(load(spark, sf_dir, "documents"), labels)
    return quality.drop_low_quality(docs, model)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return decontamination.decontaminate(docs, load(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source has its target share of the word count."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and a `slot` to every row, including duplicates."""
    return sharding.shard_documents(docs, shards=SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    See each stage's operator for how nulls, duplicates and extra columns are handled. Empty
    input produces an empty result.
    """
    docs = load(spark, sf_dir, "documents")
    materializer = IterativeMaterializer(spark)
    for _, stage in STAGES:
        with scratch_scope():
            docs, _ = materializer.advance(stage(spark, docs, sf_dir))
    return docs
