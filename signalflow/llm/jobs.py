"""Command-line jobs that run each corpus operator on stored tables."""

from pyspark.sql import DataFrame, SparkSession

from signalflow.llm import (
    decontamination,
    extraction,
    fingerprints,
    jaccard_join,
    mixing,
    pii,
    quality,
    sharding,
    toxicity,
)
from signalflow.llm.katz import KatzModel
from signalflow.sources.tables import read_table


def extract_text(
    spark: SparkSession, pages: str, examples: str | None = None
) -> DataFrame:
    """Replace each page's HTML with its main text; `examples` are pages with `main_text` labels."""
    tree = extraction.fit_block_tree(read_table(spark, examples)) if examples else None
    return extraction.extract_text(read_table(spark, pages), tree).drop("html")


def score_quality(spark: SparkSession, documents: str, labels: str) -> DataFrame:
    """Add a `quality_score` column using a model trained on the labelled documents."""
    docs = read_table(spark, documents)
    model = quality.fit_quality_model(docs, read_table(spark, labels))
    return docs.withColumn("quality_score", quality.quality_score(model))


def score_toxicity(spark: SparkSession, documents: str, labels: str) -> DataFrame:
    """Add a `toxicity_score` column using a model trained on the labelled documents."""
    docs = read_table(spark, documents)
    model = toxicity.fit_toxicity_model(docs, read_table(spark, labels))
    return docs.withColumn("toxicity_score", toxicity.toxicity_score(model))


def score_language(
    spark: SparkSession, documents: str, training: str, order: int = 2
) -> DataFrame:
    """Return each document's log10 probability under a Katz model fitted on `training`."""
    return KatzModel.fit(read_table(spark, training), order).score(
        read_table(spark, documents)
    )


def drop_near_duplicates(
    spark: SparkSession, documents: str, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by Jaccard similarity of their word shingles and keep one per cluster."""
    return jaccard_join.drop_near_duplicates(
        read_table(spark, documents), width, threshold
    )


def write_similar_pairs(
    spark: SparkSession,
    documents: str,
    target: str,
    width: int = 5,
    threshold: float = 0.8,
) -> None:
    """Write the `pairs` of similar texts, and their `members` with link counts, to a new folder."""
    links = jaccard_join.jaccard_links(read_table(spark, documents), width, threshold)
    for name, table in links._asdict().items():
        table.write.parquet(f"{target}/{name}")


def edit_classes(
    spark: SparkSession, documents: str, embedding: fingerprints.EditEmbedding
) -> DataFrame:
    """Cluster documents by character-level edit distance."""
    return fingerprints.cluster_by_edit_distance(
        read_table(spark, documents), embedding
    )


def decontaminate(spark: SparkSession, documents: str, benchmark: str) -> DataFrame:
    """Drop documents that contain a benchmark item, including variants with different values."""
    return decontamination.decontaminate(
        read_table(spark, documents), read_table(spark, benchmark)
    )


def redact(spark: SparkSession, documents: str) -> DataFrame:
    """Replace PII in each text with a placeholder naming its type."""
    return pii.redact(read_table(spark, documents))


def mix_sources(
    spark: SparkSession,
    documents: str,
    weights: str,
    total_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents so that source proportions match the `weights` table."""
    tables = read_table(spark, documents), read_table(spark, weights)
    return mixing.mix_sources(
        *tables, total_share=total_share, max_repeats=max_repeats, seed=seed
    )


def write_shards(
    spark: SparkSession,
    documents: str,
    target: str,
    dimensions: list[str] | None = None,
    shards: int | None = None,
    target_bytes: int = 2**30,
) -> None:
    """Write the documents to a new folder, partitioned by shard and sorted by slot."""
    shard_options = {
        "dimensions": dimensions,
        "shards": shards,
        "target_bytes": target_bytes,
    }
    sharded_docs = sharding.shard_documents(
        read_table(spark, documents), **shard_options
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(target)


COMMANDS = {
    "extract-text": extract_text,
    "score-quality": score_quality,
    "score-toxicity": score_toxicity,
    "score-language": score_language,
    "drop-near-duplicates": drop_near_duplicates,
    "write-similar-pairs": write_similar_pairs,
    "edit-classes": edit_classes,
    "decontaminate": decontaminate,
    "redact": redact,
    "mix-sources": mix_sources,
    "write-shards": write_shards,
}
