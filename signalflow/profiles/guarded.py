"""Updates and deletes that apply only when all their guard conditions hold.

Each change depends on the preceding ones. Conditions compare a column with constants, so a row's
state reduces to a small bitmask: whether it exists and which conditions it satisfies. Each change
tests and updates that mask. A log too long for one task is split into segments, and each is first
evaluated for every possible entry mask to determine the entry mask of the next.
"""

import json
import operator
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Any, NamedTuple, Self

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.operators.keyed import latest_by_key
from signalflow.operators.schemas import coerce
from signalflow.operators.sequences import (
    MAX_SEGMENT_ROWS,
    running_maxima,
    segment_logs,
)
from signalflow.plans.lineage import materialize
from signalflow.plans.lookups import Lookup
from signalflow.profiles.conditional import INSERT

MAX_CONDITIONS = 16

_EXISTS_BIT = 1
_STEP_COLUMNS = ["tested", "wanted", "kept", "added"]
_OPERATORS = {
    "=": operator.eq,
    "!=": lambda value, other: ~value.eqNullSafe(other),
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda value, allowed: value.isin(*allowed),
}


class Condition(NamedTuple):
    """A predicate comparing a column to a constant (a list for `in`). Null satisfies only `!=`."""

    column: str
    test: str
    constant: Any

    def holds(self, value: Column) -> Column:
        return _OPERATORS[self.test](value, self.constant).eqNullSafe(True)


class Guard(NamedTuple):
    """Preconditions for a `set` or `delete` on one cell, or for a row delete if `cell` is None."""

    op: str
    cell: str | None
    conditions: Sequence[Condition]

    @classmethod
    def from_json(cls, text: str) -> Self:
        op, cell, condition_specs = json.loads(text)
        return cls(op, cell, [Condition(*spec) for spec in condition_specs])


def guarded_outcomes(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    guards: Sequence[Guard],
    inserted_cell: str,
    max_segment_rows: int = MAX_SEGMENT_ROWS,
) -> DataFrame:
    """Return `change_id`, the keys, `applied`, `exists_after` and an `after` struct per change.

    `changes` must contain the keys, `change_id`, `op`, `cell_name` and `new_value`. Changes are
    deduplicated and evaluated in `change_id` order. An insert creates a missing row with only
    `inserted_cell` set. Guarded changes require an existing row, and all others are ignored.
    `after` holds the writable columns, and `renewed` indicates whether the row has been deleted
    or inserted as of that change.
    """
    types = {field.name: field.dataType for field in table.schema}
    writable = list(
        dict.fromkeys([inserted_cell, *(guard.cell for guard in guards if guard.cell)])
    )
    conditions = list(
        {repr(c): c for guard in guards for c in guard.conditions}.values()
    )
    if len(conditions) > MAX_CONDITIONS:
        raise ValueError(
            f"at most {MAX_CONDITIONS} different conditions can be checked"
        )
    op, cell = F.col("op"), F.col("cell_name")
    is_insert = op == INSERT
    is_row_level = is_insert | cell.isNull()

    def pack_bits(bits: Sequence[Column]) -> Column:
        return reduce(
            operator.add, (F.shiftleft(b.cast("int"), i) for i, b in enumerate(bits))
        )

    def get_new_value(name: str) -> Column:
        is_set = F.when(is_insert, name == inserted_cell).otherwise(
            (op == "set") & (cell == name)
        )
        return F.when(is_set, coerce(F.col("new_value"), types[name]))

    def modifies(name: str) -> Column:
        return is_row_level | (cell == name)

    test_mask = F.when(is_insert, _EXISTS_BIT)
    for guard in guards:
        bits = sum({2 << conditions.index(condition) for condition in guard.conditions})
        test_mask = test_mask.when(
            (op == guard.op) & cell.eqNullSafe(guard.cell), _EXISTS_BIT + bits
        )
    satisfied = (
        modifies(c.column) & c.holds(get_new_value(c.column)) for c in conditions
    )
    step_masks = {
        "tested": test_mask,
        "wanted": F.when(is_insert, 0).otherwise(test_mask),
        "kept": pack_bits([~is_row_level, *(~modifies(c.column) for c in conditions)]),
        "added": pack_bits([is_insert, *satisfied]),
    }
    key = F.struct(*keys).alias("key")
    log = changes.where(test_mask.isNotNull()).select(
        key, "change_id", op, cell, "new_value"
    )
    entry_mask = pack_bits(
        [F.lit(True), *(c.holds(F.col(c.column)) for c in conditions)]
    )
    stored = table.select(
        key, entry_mask.alias("entry"), F.struct(*writable).alias("stored")
    )
    steps = materialize(
        Lookup.measured(stored)
        .join_onto(log.distinct(), ["key"])
        .withColumns(step_masks)
    )
    decisions = _evaluate_guards(
        steps.fillna({"entry": 0}), 2 << len(conditions), max_segment_rows
    )

    def build_write(predicate: Column, value: Column) -> Column:
        return F.when(
            F.col("applied") & predicate, F.struct("change_id", value.alias("value"))
        )

    writes = {
        f"last_{name}": build_write(modifies(name), get_new_value(name))
        for name in writable
    }
    history = running_maxima(
        materialize(steps.join(decisions, ["key", "change_id"])),
        "key",
        ["change_id"],
        max_segment_rows,
        renewal=build_write(is_row_level, is_insert),
        **writes,
    )
    after_columns = (
        F.when(F.isnull(write), F.col("stored")[name])
        .otherwise(F.col(write)["value"])
        .alias(name)
        for name, write in zip(writable, writes)
    )
    return history.select(
        "change_id",
        "key.*",
        "applied",
        F.coalesce("renewal.value", F.isnotnull("entry")).alias("exists_after"),
        F.struct(*after_columns).alias("after"),
        F.isnotnull("renewal").alias("renewed"),
    )


def apply_guarded(
    table: DataFrame, outcomes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge each key's latest `guarded_outcomes` row into the table, dropping deleted rows."""
    latest = latest_by_key(outcomes, keys, ["change_id"])
    merged = table.join(
        latest.select(*keys, F.struct("*").alias("_last")), list(keys), "full"
    )
    outcome = F.col("_last")
    writable = outcomes.schema["after"].dataType.names

    def resolve_column(name: str) -> Column:
        value = (
            outcome["after"][name]
            if name in writable
            else F.when(~outcome.renewed, F.col(name))
        )
        return F.when(outcome.isNull(), F.col(name)).otherwise(value)

    values = {name: resolve_column(name) for name in table.drop(*keys).columns}
    return merged.where(outcome.isNull() | outcome.exists_after).withColumns(values)[
        table.columns
    ]


def _evaluate_guards(
    steps: DataFrame, num_masks: int, max_segment_rows: int
) -> DataFrame:
    """Determine whether each change is `applied`, starting from its key's entry mask."""
    steps = steps.select("key", "change_id", "entry", *_STEP_COLUMNS)
    logs = segment_logs(steps, "key", ["change_id"], max_segment_rows)
    rows = logs.short.withColumn("segment", F.lit(-1))
    if logs.long is not None:
        entry_ddl = logs.long.select("key", "segment", "entry").schema.toDDL()
        segments = logs.long.groupBy("key", "segment")
        exits = segments.applyInPandas(
            lambda log: _compute_exit_masks(num_masks, log),
            f"{entry_ddl}, to array<int>",
        )
        entries = Lookup.stored(
            exits.groupBy("key").applyInPandas(_propagate_entry_masks, entry_ddl)
        )
        rows = rows.unionByName(
            entries.join_onto(logs.long.drop("entry"), ["key", "segment"])
        )
    return (
        rows.repartition("key", "segment")
        .sortWithinPartitions("key", "segment", "change_id")
        .mapInPandas(
            _replay, f"{steps['key', 'change_id'].schema.toDDL()}, applied boolean"
        )
    )


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current_segment = state = None
    for batch in batches:
        applied = []
        steps = zip(
            *(batch[name] for name in ("key", "segment", "entry", *_STEP_COLUMNS))
        )
        for key, segment, entry_mask, test_mask, expected, keep_mask, set_mask in steps:
            if (key, segment) != current_segment:
                current_segment = (key, segment)
                state = entry_mask
            applied.append(state & test_mask == expected)
            state = state & keep_mask | set_mask if applied[-1] else state
        yield batch[["key", "change_id"]].assign(applied=applied)


def _compute_exit_masks(num_masks: int, segment: pd.DataFrame) -> pd.DataFrame:
    """Compute a segment's exit mask for every possible entry mask."""
    by_state = {mask: [mask] for mask in range(num_masks)}
    for test_mask, expected, keep_mask, set_mask in (
        segment.sort_values("change_id")[_STEP_COLUMNS].to_numpy().tolist()
    ):
        previous, by_state = by_state, defaultdict(list)
        for state, entries in previous.items():
            by_state[
                state & keep_mask | set_mask if state & test_mask == expected else state
            ] += entries
    exits = sorted(
        (entry, state) for state, entries in by_state.items() for entry in entries
    )
    return segment[["key", "segment", "entry"]][:1].assign(
        to=[[state for _, state in exits]]
    )


def _propagate_entry_masks(segments: pd.DataFrame) -> pd.DataFrame:
    segments = segments.sort_values("segment")
    entry_masks = [segments["entry"].iloc[0]]
    for exit_masks in segments.pop("to"):
        entry_masks.append(exit_masks[entry_masks[-1]])
    return segments.assign(entry=entry_masks[:-1])
