import json
import random

import pytest

from signalflow.operators.json_fields import infer_fields, merge_documents
from tests.support import make_df, sorted_rows

LOG_SCHEMA = "key int, place int, payload string"
JSON_TYPE_NAMES = {str: "string", bool: "boolean", int: "number", type(None): "null"}


def reference_merge(existing, incoming):
    if isinstance(incoming, dict):
        common_keys = existing.keys() & incoming.keys()
        return (
            existing
            | incoming
            | {
                key: reference_merge(existing[key], incoming[key])
                for key in common_keys
            }
        )
    existing_values = existing if isinstance(existing, list) else [existing]
    if isinstance(incoming, list):
        return list(dict.fromkeys(existing_values + incoming))
    return existing if incoming in existing_values else [*existing_values, incoming]


def flatten_document(document, prefix=""):
    for name, value in document.items():
        if isinstance(value, dict):
            yield from flatten_document(value, f"{prefix}{name}.")
            continue
        for position, element in (
            enumerate(value, 1) if isinstance(value, list) else [(0, value)]
        ):
            text = element if isinstance(element, str) else json.dumps(element)
            yield prefix + name, position, JSON_TYPE_NAMES[type(element)], text


@pytest.mark.parametrize("segment_rows", [4, 10_000])
def test_merge_matches_sequential_reference(spark, segment_rows):
    rng = random.Random(3)
    scalars = ["a", "7", 7, True, None]

    def random_value():
        return rng.choice([*scalars, [], rng.choices(scalars, k=4)])

    log, merged = [], {}
    for offset in range(60):
        fields = [
            ("a", random_value()),
            ("b", random_value()),
            ("in", {"c": random_value(), "empty": {}}),
        ]
        key, document = rng.choice([0, rng.randrange(20)]), dict(rng.sample(fields, 2))
        log.append((key, offset, json.dumps(document)))
        merged[key] = reference_merge(merged.get(key, {}), document)
    result = merge_documents(
        make_df(spark, LOG_SCHEMA, log[::-1]), "key", "place", "payload", segment_rows
    )
    assert sorted_rows(result) == sorted(
        (key, *row) for key in merged for row in flatten_document(merged[key])
    )


def test_merge_preserves_number_formatting(spark):
    log = [
        (1, 1, '{"n": 1.0}'),
        (1, 2, '{"n": 1.00}'),
        (1, 3, '{"n": 1.0}'),
        (1, 4, None),
    ]
    result = merge_documents(make_df(spark, LOG_SCHEMA, log), "key", "place", "payload")
    assert sorted_rows(result) == [
        (1, "n", 1, "number", "1.0"),
        (1, "n", 2, "number", "1.00"),
    ]


def test_infers_fields_in_deeply_nested_json(spark):
    nested = '{"id": "]", "x": ' + "[" * 30_000 + '{"y": 1.5}, 2' + "]" * 30_000 + "}"
    # Synthetic malformed variants: truncated, with trailing content, and with a non-JSON value.
    malformed = [nested[:-1], nested + "]", nested + nested, nested.replace("2", "NaN")]
    result = infer_fields(
        make_df(spark, "payload string", zip([nested, *malformed])), "payload"
    )
    fields = sorted_rows(result.drop("has_conflict"))
    assert fields == [("id", "string", 1), ("x", "long", 1), ("x.y", "double", 1)]
