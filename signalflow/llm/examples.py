"""Bounded, deterministic samples of labelled documents for training classifiers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalflow.llm.columns import uniform, text_or_empty
from signalflow.plans.lineage import materialize, materialize_with_metrics


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int
) -> DataFrame:
    """Sample the texts of up to `max_per_class` ids per class in `labels` (`doc_id`, `label_col`).

    Returns `doc_id`, `text`, `label`, `draw` (the sampling key, between 0 and 1) and `class_size`
    (the number of labelled documents in the class). Labels other than 0 and 1, null ids and ids
    with conflicting labels are ignored. The corpus is not shuffled.
    """
    label = F.col(label_col).cast("int")
    resolved_labels, class_sizes = materialize_with_metrics(
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi"),
        **{
            f"class_{class_id}": F.count_if(F.col("label") == class_id)
            for class_id in (0, 1)
        },
    )
    randomized_labels = resolved_labels.withColumn("draw", uniform("doc_id")).orderBy(
        "draw"
    )
    class_samples = (
        randomized_labels.filter(F.col("label") == class_id)
        .limit(max_per_class)
        .withColumn("class_size", F.lit(class_sizes[f"class_{class_id}"]).cast("long"))
        for class_id in (0, 1)
    )
    sampled_labels = materialize(reduce(DataFrame.union, class_samples))
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
