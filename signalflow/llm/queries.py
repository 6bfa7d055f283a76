"""Predefined reports that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.llm import (
    decontamination,
    extraction,
    jaccard_join,
    mixing,
    pii,
    quality,
    sharding,
    toxicity,
)
from signalflow.llm.columns import in_fold
from signalflow.llm.katz import KatzModel
from signalflow.llm.pii_labelers import PII_KINDS
from signalflow.llm.tables import load

SOURCE_WEIGHTS = (3, 1, 2)
MIX = {"total_share": 1.5, "max_repeats": 2}
SHARDS = 24

# Each pair is (number of folds, index of the fold held out from training).
TOXICITY_FOLD = (5, 0)
QUALITY_FOLD = (3, 1)
LANGUAGE_MODEL_FOLD = (10, 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(*TOXICITY_FOLD)
    model = toxicity.fit_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _predictions(docs, is_held_out, toxicity.toxicity_score(model))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extraction.extract_text(load(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_join.cluster_by_jaccard(
        load(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(*QUALITY_FOLD)
    model = quality.fit_quality_model(
        docs, load(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _predictions(docs, is_held_out, quality.quality_score(model))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with per-kind counts and a SHA-256 digest of the base spans."""
    base_spans = F.filter("spans", lambda span: span.base)

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return pii.find_pii(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_base_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.base
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix sized at 150% of the corpus."""
    docs = load(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 size-balanced shards, clustered by metadata."""
    plan = sharding.plan_shards(load(spark, data_dir, "documents"), shards=SHARDS)
    return plan.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under Katz and unigram models fit on 90% of the corpus."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = KatzModel.fit(docs.filter(~is_held_out))
    unigram_scores_df = model.vocabulary.score(docs).withColumnRenamed(
        "score", "base_score"
    )
    return unigram_scores_df.join(model.score(docs), "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _predictions(docs: DataFrame, is_held_out: Column, score: Column) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
