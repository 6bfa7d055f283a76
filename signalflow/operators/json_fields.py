"""Field inference and merging by key for schemaless JSON documents.

Documents can be arbitrarily nested, so each is flattened in Python; Spark handles all aggregation
across batches.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalflow.operators.sequences import MAX_SEGMENT_ROWS, running_totals
from signalflow.plans.lineage import materialize

_BRACKET_OR_RUN = re.compile(r'(?:"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++)++|.', re.DOTALL)
_VALUE_SCHEMA = (
    "field_path string, place int, repeat int, value_type string, value_text string"
)


class _NumberLiteral(NamedTuple):
    """A JSON number with its source text preserved."""

    kind: str
    text: str


# NaN and Infinity are not valid JSON; parsing them with int raises ValueError.
_NUMBER_PARSERS = {
    "parse_int": partial(_NumberLiteral, "long"),
    "parse_float": partial(_NumberLiteral, "double"),
    "parse_constant": int,
}


def infer_fields(df: DataFrame, column: str) -> DataFrame:
    """Count `documents` per `field_path` and `field_type`, and flag type conflicts.

    Only JSON objects are counted. Nested fields use dot-separated paths, and array elements use
    the array's path. Each batch is pre-aggregated to one count per field and type.
    """
    schema = "field_path string, field_type string, documents bigint"
    partial_counts = df.select(column).dropna().mapInArrow(_count_fields, schema)
    fields = partial_counts.groupBy("field_path", "field_type").agg(
        F.sum("documents").alias("documents")
    )
    n_types = F.count("*").over(Window.partitionBy("field_path"))
    return fields.withColumn("has_conflict", n_types > 1)


def merge_documents(
    df: DataFrame,
    key: str,
    order_col: str,
    column: str,
    max_segment_rows: int = MAX_SEGMENT_ROWS,
) -> DataFrame:
    """Deep-merge each key's JSON objects by `order_col`, collecting conflicting values into lists.

    A later value is appended unless the field already contains it. A list keeps its own duplicates
    until another list is merged into it. Returns one row per value: the key, `field_path`,
    `value_no` (1-based in a list, otherwise 0), `value_type` and `value_text`. Containers nested in
    lists are dropped. The result depends only on where each value first occurs, so the documents of
    a hot key are aggregated in parallel rather than replayed sequentially.
    """

    @F.arrow_udf(f"array<struct<{_VALUE_SCHEMA}>>")
    def flatten(texts: pa.Array) -> pa.Array:
        names = [field.split()[0] for field in _VALUE_SCHEMA.split(",")]
        types = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string()]
        rows = [list(_to_value_rows(document)) for document in _parse_objects(texts)]
        return pa.array(rows, pa.list_(pa.struct(zip(names, types))))

    field_key = F.struct(key, "field_path").alias("field")
    values = materialize(
        df.select(key, F.col(order_col).alias("_order"), F.inline(flatten(column)))
        .groupBy(field_key, "value_type", "value_text", "repeat")
        .agg(
            F.min(F.struct("_order", "place")).alias("first"),
            F.max("_order").alias("last"),
        )
    )
    is_list_marker = F.col("value_type").isNull()
    field_flags = values.groupBy("field").agg(
        (F.count("*") > 1).alias("is_list"),
        (F.max(F.when(is_list_marker, F.col("last"))) == F.min("first._order")).alias(
            "only_list"
        ),
    )
    merged_df = values.join(field_flags, "field").filter(
        ~is_list_marker & ((F.col("repeat") == 0) | F.col("only_list"))
    )
    numbered_df = running_totals(
        merged_df, "field", ["first"], max_segment_rows, number=F.lit(1)
    )
    value_no = (
        F.when(F.col("is_list"), F.col("number"))
        .otherwise(0)
        .cast("int")
        .alias("value_no")
    )
    return numbered_df.select("field.*", value_no, "value_type", "value_text")


def _parse_objects(texts: pa.Array) -> Iterator[dict]:
    """Parse each text into a dict, yielding an empty one if it is not a valid JSON object."""
    decoder = json.JSONDecoder(**_NUMBER_PARSERS)
    for text in texts.to_pylist():
        try:
            try:
                document = decoder.decode(text or "")
            except RecursionError:
                document = _decode_iteratively(text)
        except ValueError:
            document = None
        yield document if isinstance(document, dict) else {}


def _decode_iteratively(text: str) -> Any:
    """Decode JSON bottom-up without recursion, using NaN as a placeholder for nested containers."""

    def decode_container(fragments: list[str], children: list) -> Any:
        def resolve_placeholder(constant: str) -> Any:
            return children.pop() if children else int(constant)

        children.reverse()
        return json.loads(
            " ".join(fragments),
            **(_NUMBER_PARSERS | {"parse_constant": resolve_placeholder}),
        )

    stack = [([], [])]
    for fragment in _BRACKET_OR_RUN.findall(text):
        if fragment in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(fragment)
        if fragment in ("]", "}") and len(stack) > 1:
            value = decode_container(*stack.pop())
            stack[-1][0].append("NaN")
            stack[-1][1].append(value)
    return decode_container(*stack[-1])


def _flatten_fields(document: dict, into_lists: bool) -> Iterator[tuple[str, Any]]:
    stack = list(document.items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}", member) for name, member in value.items())
        elif into_lists and isinstance(value, list):
            stack.extend((path, element) for element in value)
        else:
            yield _sanitize_surrogates(path), value


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _literal_type_and_text(value: Any) -> tuple[str, str]:
    if isinstance(value, str):
        return "string", _sanitize_surrogates(value)
    if isinstance(value, _NumberLiteral):
        return "number", value.text
    return "null" if value is None else "boolean", json.dumps(value)


def _to_value_rows(document: dict) -> Iterator[tuple]:
    """Yield `_VALUE_SCHEMA` rows. Each list, even if empty, gets a marker row with a null type."""
    for path, value in _flatten_fields(document, into_lists=False):
        if not isinstance(value, list):
            yield path, 0, 0, *_literal_type_and_text(value)
            continue
        yield path, 0, 0, None, None
        occurrences = Counter()
        for position, element in enumerate(value, 1):
            if not isinstance(element, (dict, list)):
                yield path, position, occurrences[element], *_literal_type_and_text(
                    element
                )
                occurrences[element] += 1


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for document in _parse_objects(batch.column(0)):
            counts.update(
                {
                    (
                        path,
                        (
                            value.kind
                            if isinstance(value, _NumberLiteral)
                            else _literal_type_and_text(value)[0]
                        ),
                    )
                    for path, value in _flatten_fields(document, into_lists=True)
                    if value is not None
                }
            )
        if counts:
            columns = [*zip(*counts), list(counts.values())]
            yield pa.record_batch(columns, ["field_path", "field_type", "documents"])
