"""Conditional writes: insert-if-absent, update-if-exists and compare-and-set.

Each change depends on the preceding ones, so a profile's log is replayed in order. A log too long
for one task is split into segments. Each segment is first summarized as a transition table from
entry state to exit state. Joining those tables resolves every segment's entry state, after which
all segments are replayed in parallel.
"""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.operators.keyed import latest_by_key
from signalflow.operators.sequences import MAX_SEGMENT_ROWS, segment_logs
from signalflow.plans.lineage import materialize
from signalflow.plans.lookups import Lookup
from signalflow.profiles.cells import KEY

INSERT = "insert_if_absent"
UPDATE = "update_if_exists"
COMPARE = "update_if_equal"

# A state is encoded as a string: `_ABSENT`, `_NULL`, or '=' followed by the value. In a transition
# table, `_OTHER` matches any unlisted state of an existing row; as a result it means "unchanged".
_ABSENT, _NULL, _OTHER = "absent", "null", "other"
_ENTER_OP = "enter"
_SEGMENT_KEYS = [KEY, "segment"]
_REPLAY_SCHEMA = (
    f"change_id long, {KEY} long, applied boolean, before string, to string"
)
_SUMMARY_SCHEMA = f"{KEY} long, segment int, state string, to string"


def conditional_outcomes(
    profiles: DataFrame,
    changes: DataFrame,
    column: str = "status",
    max_segment_rows: int = MAX_SEGMENT_ROWS,
) -> DataFrame:
    """Return whether each conditional change was `applied`, with the value before and after it.

    Changes are deduplicated and evaluated in `change_id` order. Comparisons are null-safe.
    """
    states = _encode_state("expected").alias("expected"), _encode_state(
        "new_value"
    ).alias("to")
    conditional_changes = changes.where(F.col("op").isin(INSERT, UPDATE, COMPARE))
    log = conditional_changes.select(KEY, "change_id", "op", *states).distinct()
    logs = segment_logs(log, KEY, ["change_id"], max_segment_rows)
    log_keys = conditional_changes.select(KEY).distinct()
    stored = profiles.select(KEY, _encode_state(column).alias("to")).join(
        log_keys, KEY, "left_semi"
    )
    # A short log is a single segment, numbered -1 to distinguish it from segments of long logs.
    rows, entry_states = (
        df.withColumn("segment", F.lit(-1)) for df in (logs.short, stored)
    )
    if logs.long is not None:
        rows = rows.unionByName(logs.long)
        entry_states = entry_states.unionByName(
            _hot_key_entry_states(logs.long, logs.segments, stored)
        )
    replayed = (
        rows.unionByName(
            entry_states.withColumn("op", F.lit(_ENTER_OP)), allowMissingColumns=True
        )
        .repartition(*_SEGMENT_KEYS)
        .sortWithinPartitions(*_SEGMENT_KEYS, F.asc_nulls_first("change_id"))
        .select(
            *_SEGMENT_KEYS,
            "op",
            "expected",
            "to",
            F.zeroifnull("change_id").alias("change_id"),
        )
        .mapInPandas(_replay, _REPLAY_SCHEMA)
    )
    after = F.when(F.col("applied"), F.col("to")).otherwise(F.col("before"))
    return replayed.select(
        "change_id",
        KEY,
        "applied",
        _decode_state(F.col("before")).alias(f"{column}_before"),
        _decode_state(after).alias(f"{column}_after"),
    )


def apply_outcomes(
    profiles: DataFrame, outcomes: DataFrame, column: str = "status"
) -> DataFrame:
    """Merge the applied changes into `profiles`, adding rows for newly inserted profiles."""
    applied = outcomes.where("applied").select(KEY, "change_id", f"{column}_after")
    merged = profiles.join(latest_by_key(applied, [KEY], ["change_id"]), KEY, "full")
    value = F.when(F.col("change_id").isNull(), F.col(column)).otherwise(
        F.col(f"{column}_after")
    )
    return merged.withColumn(column, value).select(*profiles.columns)


def _encode_state(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), column), F.lit(_NULL))


def _decode_state(state: Column) -> Column:
    return F.when(state.startswith("="), F.substr(state, F.lit(2)))


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay sorted segments. Each starts with an entry-state row unless the profile is absent."""
    current_segment, state = None, _ABSENT
    for batch in batches:
        applied, before = [], []
        steps = zip(*(batch[name] for name in (KEY, "segment", "op", "expected", "to")))
        for key, segment, op, expected, new_state in steps:
            if (key, segment) != current_segment:
                current_segment, state = (key, segment), _ABSENT
            if state == _ABSENT:
                should_apply = op in (INSERT, _ENTER_OP)
            else:
                should_apply = op == UPDATE or (op == COMPARE and state == expected)
            applied.append(should_apply)
            before.append(state)
            state = new_state if should_apply else state
        outcomes = batch.assign(applied=applied, before=before)[
            batch["op"] != _ENTER_OP
        ]
        yield outcomes[["change_id", KEY, "applied", "before", "to"]]


def _summarize_transitions(keys: tuple, segment: pd.DataFrame) -> pd.DataFrame:
    """Map each entry `state` to its exit state (`to`) by scanning the segment in reverse."""
    exits = {_ABSENT: _ABSENT, _OTHER: _OTHER}
    log_desc = segment.sort_values("change_id", ascending=False)
    for op, expected, state in zip(
        log_desc["op"], log_desc["expected"], log_desc["to"]
    ):
        exit_state = exits.get(
            state, state if exits[_OTHER] == _OTHER else exits[_OTHER]
        )
        if op == UPDATE:
            exits = {_ABSENT: exits[_ABSENT], _OTHER: exit_state}
        else:
            exits[_ABSENT if op == INSERT else expected] = exit_state
    return pd.DataFrame([(*keys, *transition) for transition in exits.items()])


def _hot_key_entry_states(
    log: DataFrame, num_segments: int, stored: DataFrame
) -> DataFrame:
    transitions = materialize(
        log.groupBy(*_SEGMENT_KEYS).applyInPandas(
            _summarize_transitions, _SUMMARY_SCHEMA
        )
    )
    initial = (
        transitions.select(KEY)
        .distinct()
        .join(stored, KEY, "left")
        .fillna({"to": _ABSENT})
    )
    return _entry_states(
        transitions, num_segments, initial.withColumn("segment", F.lit(0))
    )


def _entry_states(
    transitions: DataFrame, num_segments: int, initial: DataFrame
) -> DataFrame:
    """Compute each segment's entry state with a parallel prefix scan.

    Merges adjacent segments in pairs, recurses on the merged segments, then splits the pairs.
    """
    if num_segments == 1:
        return initial
    segment = F.col("segment")
    paired = transitions.withColumns(
        {"segment": F.shiftright(segment, 1), "half": segment % 2}
    )
    first, second = (
        paired.where(F.col("half") == half).drop("half") for half in (0, 1)
    )
    states = (
        paired.select(*_SEGMENT_KEYS, "state")
        .distinct()
        .withColumn("to", F.col("state"))
    )
    merged = materialize(_apply_transitions(_apply_transitions(states, first), second))
    pair_states = _entry_states(merged, math.ceil(num_segments / 2), initial)
    entry_states = pair_states.withColumn("segment", segment * 2).unionByName(
        _apply_transitions(pair_states, first).withColumn("segment", segment * 2 + 1)
    )
    return materialize(
        entry_states.join(
            transitions.where(F.col("state") == _OTHER), _SEGMENT_KEYS, "semi"
        )
    )


def _apply_transitions(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Advance each state (`to`) through its segment, leaving it as is if no transition applies."""
    wildcards = transitions.where((F.col("state") == _OTHER) & (F.col("to") != _OTHER))
    exact = transitions.select(
        *_SEGMENT_KEYS, F.col("state").alias("to"), F.col("to").alias("listed")
    )
    defaults = wildcards.select(*_SEGMENT_KEYS, F.col("to").alias("rest"))
    joined = Lookup.measured(exact).join_onto(states, [*_SEGMENT_KEYS, "to"])
    joined = Lookup.measured(defaults).join_onto(joined, _SEGMENT_KEYS)
    return joined.withColumn("to", F.coalesce("listed", "rest", "to")).select(
        *states.columns
    )
