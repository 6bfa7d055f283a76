"""Detect personally identifiable information (PII) using weak supervision.

Permissive patterns generate candidate spans, and regex, gazetteer and context labelers vote on
them. Spark counts the vote patterns across the corpus; there are at most a few thousand regardless
of corpus size. Expectation-maximisation uses these counts to estimate each labeler's reliability
and a soft label per pattern. A logistic span classifier is trained on those labels and applied as
a column expression.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalflow.llm.columns import text_or_empty
from signalflow.llm.logistic import fit_logistic, sigmoid
from signalflow.llm.pii_labelers import PII_KINDS, apply_labelers
from signalflow.plans.lineage import materialize
from signalflow.plans.lookups import Lookup

# Number of characters on each side of a span passed to the context labelers.
CONTEXT_CHARS = 40

# Prior labeler reliability, and the strength of that prior as a pseudo-count of spans.
PRIOR_RELIABILITY = 0.8
PRIOR_SPANS = 20

_SPAN_SCHEMA = "struct<start: bigint, place: int, kind: string, end: bigint, base: boolean, score: double>"


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier coefficients for each observed PII kind."""

    reliabilities: dict[str, list[float]]
    coefficients: dict[str, list[float]]

    def score(self) -> Column:
        """Return the probability that a candidate span from `propose_spans` is PII."""
        logit = F.lit(None).cast("double")
        features = F.concat(F.array(F.lit(1)), "votes", "shape")
        for kind, coefficients in self.coefficients.items():
            terms = F.zip_with(
                features, F.lit(coefficients), lambda value, weight: value * weight
            )
            kind_logit = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
            logit = F.when(F.col("kind") == kind, kind_logit).otherwise(logit)
        return F.zeroifnull(1 / (1 + F.exp(-logit)))


def find_pii(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for each row of `docs` (`doc_id`, `text`).

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, a `score`, and a
    `base` flag that is true for a valid email address, IPv4 address, card number or international
    phone number. Base spans are always included and may overlap. Spans of other kinds are included
    if they score at least `threshold` and are not contained in another span. Spans are sorted by
    start, then by kind.

    Null and empty texts have no spans, and long texts are never truncated. Duplicate rows and rows
    with null or duplicate IDs each get the spans of their own text. Empty input produces an empty
    result, and other columns are ignored.
    """
    spans_df = _build_accepted_span_lookup(docs, threshold).join_onto(
        docs.select(_document_key()), ["key"]
    )
    return spans_df.select("key.doc_id", _spans_or_empty("spans").alias("spans"))


def redact(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with its kind, e.g. `[email]`.

    Overlapping spans are all redacted, and null text stays null.
    """
    keyed_df = docs.select(_document_key(), F.struct("*").alias("row"))
    text = F.col("row.text")

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc.end + 1, F.greatest(span.start - acc.end, F.lit(0)))
        redacted_prefix = F.concat(acc.text, gap, F.lit("["), span.kind, F.lit("]"))
        return F.struct(
            redacted_prefix.alias("text"), F.greatest(acc.end, span.end).alias("end")
        )

    redacted_text = F.aggregate(
        _spans_or_empty("spans"),
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end")),
        redact_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.end + 1)),
    )
    spans_df = _build_accepted_span_lookup(docs, threshold).join_onto(keyed_df, ["key"])
    return spans_df.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def propose_spans(docs: DataFrame) -> DataFrame:
    """Extract all candidate spans from each distinct row, with labeler `votes` and `shape` features.

    Splitting the text on a pattern yields the gaps between its matches. The gaps provide the
    context, and the cumulative gap and match lengths give the offsets.
    """
    text = text_or_empty()
    prefilters = list(dict.fromkeys(kind.needs for kind in PII_KINDS))
    flagged_df = docs.select(
        _document_key(), "text", F.array(*map(text.rlike, prefilters)).alias("has")
    )
    match_exprs = [
        F.when(
            F.col("has")[prefilters.index(k.needs)],
            F.regexp_extract_all(text, F.lit(k.pattern), 0),
        )
        for k in PII_KINDS
    ]
    kind_idx = F.col("place")
    value = F.col("value")
    match_idx = F.col("nth")
    gap_before = F.col("gaps")[match_idx]
    gap_after = F.col("gaps")[match_idx + 1]
    matches_df = (
        flagged_df.select(
            "key", "text", F.posexplode(F.array(*match_exprs)).alias("place", "values")
        )
        .filter(F.size("values") > 0)
        .withColumn(
            "gaps", F.split(text, F.lit([kind.pattern for kind in PII_KINDS])[kind_idx])
        )
        .select("key", "place", "gaps", F.posexplode("values").alias("nth", "value"))
        .select(
            "key",
            "place",
            "nth",
            "value",
            F.length(gap_before).alias("gap"),
            F.right(gap_before, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(gap_after, F.lit(CONTEXT_CHARS)).alias("after"),
        )
        .distinct()
    )
    votes = apply_labelers(kind_idx, value, F.col("before"), F.col("after"))
    shape_features = [
        value.rlike("[0-9]"),
        value.rlike(r"\p{Lu}"),
        F.length(value) >= 16,
    ]
    end = F.sum(F.col("gap") + F.length(value)).over(
        Window.partitionBy("key", kind_idx).orderBy(match_idx)
    )
    return matches_df.select(
        "key",
        kind_idx,
        F.lit([kind.name for kind in PII_KINDS])[kind_idx].alias("kind"),
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        (
            F.lit([kind.base for kind in PII_KINDS])[kind_idx] & (votes["regex"] > 0)
        ).alias("base"),
        F.array(*votes.values()).alias("votes"),
        F.array(*shape_features).cast("array<int>").alias("shape"),
    )


def fit_span_model(spans: DataFrame) -> SpanModel:
    """Fit a separate classifier per PII kind on the unlabelled output of `propose_spans`."""
    pattern_counts = sorted(spans.groupBy("kind", "votes", "shape").count().collect())
    model = SpanModel({}, {})
    for kind in dict.fromkeys(row.kind for row in pattern_counts):
        _, votes, shapes, counts = map(
            np.array, zip(*(p for p in pattern_counts if p.kind == kind))
        )
        reliabilities = estimate_reliabilities(votes, counts)
        # Treat spans on which every labeler abstains as negative examples.
        labels = np.where(votes.any(axis=1), _posterior(votes, reliabilities), 0.05)
        features = np.column_stack([np.ones(len(counts)), votes, shapes])
        model.reliabilities[kind] = reliabilities.tolist()
        model.coefficients[kind] = fit_logistic(
            features, labels, counts, ridge=0.01
        ).tolist()
    return model


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, num_iterations: int = 200
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote pattern counts using EM.

    Assumes that labelers make independent errors and are no worse than chance. Patterns with only
    one vote are ignored because they carry no information about that labeler's accuracy.
    """
    overlap_counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    total_votes = overlap_counts @ (votes != 0) + PRIOR_SPANS
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(num_iterations):
        pii_prob = _posterior(votes, reliabilities)[:, None]
        correct_votes = overlap_counts @ (
            (votes > 0) * pii_prob + (votes < 0) * (1 - pii_prob)
        )
        reliabilities = np.clip(
            (correct_votes + PRIOR_RELIABILITY * PRIOR_SPANS) / total_votes, 0.5, 0.999
        )
    return reliabilities


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "key"
    )


def _spans_or_empty(spans_col: str) -> Column:
    return F.coalesce(spans_col, F.array().cast(f"array<{_SPAN_SCHEMA}>"))


def _build_accepted_span_lookup(docs: DataFrame, threshold: float) -> Lookup:
    candidates_df = materialize(propose_spans(docs))
    is_non_base_kind = ~F.col("kind").isin(
        [kind.name for kind in PII_KINDS if kind.base]
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", F.desc("end"), "place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("start", "place", "kind", "end", "base", "score")
    return Lookup.stored(
        candidates_df.withColumn("score", fit_span_model(candidates_df).score())
        .filter(F.col("base") | (is_non_base_kind & (F.col("score") >= threshold)))
        .withColumn("reached", F.zeroifnull(F.max("end").over(preceding_window)))
        .filter(F.col("base") | (F.col("end") > F.col("reached")))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
