"""Transform nested event fields. Paths use dot notation (`a.b.c`), and null means missing."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampType

from signalflow.functions.text import empty_if_null
from signalflow.functions.times import format_utc
from signalflow.operators.schemas import coerce

_PLACEHOLDER = re.compile(r"(%\{[^}]+\})")
_ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def field_type(events: DataFrame, path: str) -> DataType | None:
    """Return the data type at `path`, or None if the schema has no such field."""
    current_type = events.schema
    for name in path.split("."):
        if not isinstance(current_type, StructType) or name not in current_type.names:
            return None
        current_type = current_type[name].dataType
    return current_type


def set_field(events: DataFrame, path: str, value: Column) -> DataFrame:
    """Add or overwrite a field, creating any missing parent structs."""
    parent, _, name = path.rpartition(".")
    if not parent:
        return events.withColumn(name, value)
    parent_type = field_type(events, parent)
    if parent_type is None:
        return set_field(events, parent, F.struct(value.alias(name)))
    siblings = F.struct(*(f"{parent}.{sibling}" for sibling in parent_type.names))
    return set_field(events, parent, siblings.withField(name, value))


def rename_field(events: DataFrame, path: str, new_name: str) -> DataFrame:
    """Rename a field, preserving its position in the schema."""
    parent, _, name = path.rpartition(".")
    if not parent or field_type(events, path) is None:
        return events.withColumnRenamed(path, new_name)
    fields = [
        F.col(parent)[field_name].alias(new_name if field_name == name else field_name)
        for field_name in field_type(events, parent).names
    ]
    return _update_field(
        events, parent, F.when(F.col(parent).isNotNull(), F.struct(*fields))
    )


def convert_field(events: DataFrame, path: str, data_type: str) -> DataFrame:
    """Cast a field to `data_type`; values that cannot be cast become null."""
    old_type = field_type(events, path)
    if old_type is None:
        return events
    return _update_field(
        events, path, coerce(F.col(path), DataType.fromDDL(data_type), old_type)
    )


def remove_field(events: DataFrame, path: str) -> DataFrame:
    """Drop a field, along with any parent struct that would be left empty."""
    parent, _, name = path.rpartition(".")
    if field_type(events, path) is None:
        return events
    if not parent:
        return events.drop(name)
    if len(field_type(events, parent)) == 1:
        return remove_field(events, parent)
    return _update_field(events, parent, F.col(parent).dropFields(name))


def add_value(events: DataFrame, path: str, value: Column) -> DataFrame:
    """Append a value to a field, which becomes an array in all rows since a column has one type."""
    old_type = field_type(events, path)
    existing = (
        F.array()
        if old_type is None
        else empty_if_null(_as_array(F.col(path), old_type))
    )
    return set_field(events, path, F.concat(existing, F.array(value)))


def set_default(events: DataFrame, path: str, value: Column) -> DataFrame:
    """Set a field only where it is null or missing."""
    field_exists = field_type(events, path) is not None
    return set_field(events, path, F.coalesce(path, value) if field_exists else value)


def tag_events(
    events: DataFrame, when: Column, add: Sequence[str] = (), remove: Sequence[str] = ()
) -> DataFrame:
    """Update the tags of events that match `when`.

    Appends `add` without deduplicating, then drops every occurrence of the tags in `remove`.
    """
    tags = F.concat(empty_if_null(F.col("tags")), F.lit(list(add)))
    for tag in remove:
        tags = F.array_remove(tags, tag)
    return events.withColumn("tags", F.when(when, tags).otherwise(F.col("tags")))


def render_template(
    events: DataFrame, template: str, time_field: str = "received_at"
) -> Column:
    """Substitute `%{field}`, `%{[parent][field]}` and `%{+<datetime pattern>}` in a template.

    Arrays are joined with commas, structs and maps are serialized as JSON, and timestamps are
    formatted in UTC. Placeholders for null or missing fields are left unchanged.
    """

    def resolve(reference: str) -> Column:
        if reference.startswith("+"):
            return format_utc(F.col(time_field), reference[1:])
        path = reference.strip("[]").replace("][", ".")
        match field_type(events, path):
            case None:
                return F.lit(None)
            case ArrayType():
                return F.array_join(F.col(path).cast("array<string>"), ",")
            case StructType() | MapType():
                return F.to_json(path, {"timeZone": "UTC"})
            case TimestampType():
                return format_utc(F.col(path), _ISO_INSTANT)
        return F.col(path).cast("string")

    def render_token(token: str) -> Column:
        is_placeholder = _PLACEHOLDER.fullmatch(token)
        return (
            F.coalesce(resolve(token[2:-1]), F.lit(token))
            if is_placeholder
            else F.lit(token)
        )

    return F.concat(*map(render_token, _PLACEHOLDER.split(template)))


def merge_records(
    events: DataFrame, left: str, right: str, keep_repeats: bool = False
) -> Column:
    """Recursively merge two structs, combining the values of shared fields into arrays.

    Left values come first. Where both sides are non-null, values are deduplicated, keeping the
    first occurrence, unless `keep_repeats` is set. Maps are merged by key in the same way.
    """
    left_type = field_type(events, left)
    right_type = field_type(events, right)
    if left_type is None or right_type is None:
        return F.col(right if left_type is None else left)
    return _merge_values(F.col(left), F.col(right), left_type, right_type, keep_repeats)


def _merge_values(
    left: Column,
    right: Column,
    left_type: DataType,
    right_type: DataType,
    keep_repeats: bool,
) -> Column:
    def merge_field(name: str) -> Column:
        if name in left_type.names and name in right_type.names:
            types = left_type[name].dataType, right_type[name].dataType
            return _merge_values(left[name], right[name], *types, keep_repeats).alias(
                name
            )
        return (left if name in left_type.names else right)[name].alias(name)

    if isinstance(left_type, StructType) and isinstance(right_type, StructType):
        fields = map(merge_field, dict.fromkeys(left_type.names + right_type.names))
        return F.when(left.isNotNull() | right.isNotNull(), F.struct(*fields))
    if isinstance(left_type, MapType) and isinstance(right_type, MapType):
        types = left_type.valueType, right_type.valueType
        maps = (F.coalesce(side, F.create_map()) for side in (left, right))
        merged = F.map_zip_with(
            *maps, lambda _, a, b: _merge_values(a, b, *types, keep_repeats)
        )
        return F.when(left.isNotNull() | right.isNotNull(), merged)
    left_arr = _as_array(left, left_type)
    right_arr = _as_array(right, right_type)
    combined = F.concat(left_arr, right_arr)
    return F.coalesce(
        combined if keep_repeats else F.array_distinct(combined), left_arr, right_arr
    )


def _as_array(value: Column, value_type: DataType) -> Column:
    return (
        value
        if isinstance(value_type, ArrayType)
        else F.when(value.isNotNull(), F.array(value))
    )


def _update_field(events: DataFrame, path: str, value: Column) -> DataFrame:
    """Replace a field where its parent structs are non-null; null parents stay null."""
    column, _, subpath = path.partition(".")
    return events.withColumn(
        column, F.col(column).withField(subpath, value) if subpath else value
    )
