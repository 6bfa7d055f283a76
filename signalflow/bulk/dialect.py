"""CSV parsing and formatting of nulls, booleans, numbers, timestamps, binary and nested types."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
    TimestampType,
)

from signalflow.functions.csv import Quoting
from signalflow.functions.documents import parse_collection
from signalflow.functions.numbers import parse_decimal, parse_integer
from signalflow.functions.times import format_utc, parse_iso_time, parse_utc

DEFAULT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssZ"


@dataclass(frozen=True)
class Dialect(Quoting):
    """CSV format options shared by import and export.

    Arrays, maps and structs are encoded as JSON, and binary values as `0x`-prefixed hex.
    `time_format` is a Spark datetime pattern in UTC; imports always accept ISO timestamps too.
    Imports accept null elements in string arrays only if `null_elements` is set.
    """

    escape: str = "\\"
    header: bool = False
    charset: str = "UTF-8"
    null_marker: str = ""
    true_word: str = "True"
    false_word: str = "False"
    decimal_separator: str = "."
    thousands_separator: str = ""
    time_format: str = DEFAULT_TIME_FORMAT
    null_elements: bool = False

    def __post_init__(self) -> None:
        if any(len(char) != 1 for char in (self.delimiter, self.quote, self.escape)):
            raise ValueError("delimiter, quote and escape must be one character each")
        if self.decimal_separator == self.thousands_separator:
            raise ValueError("the decimal and the thousands separator must differ")

    @property
    def quoting(self) -> dict[str, str]:
        """Options for Spark's CSV reader and writer."""
        return {"sep": self.delimiter, "quote": self.quote, "escape": self.escape}

    def text(self, fields: Column, index: int) -> Column:
        """Return the unquoted field at `index`, or null if it equals the null marker."""
        return F.nullif(self.field_text(fields, index), F.lit(self.null_marker))

    def parse(self, text: Column, data_type: DataType) -> Column:
        """Parse a field as `data_type`, returning null if it is invalid.

        For booleans, any string other than `true_word` (case-insensitive) is false.
        """
        match data_type:
            case BooleanType():
                return F.lower(text) == self.true_word.lower()
            case IntegralType():
                return parse_integer(self._plain_number(text), data_type, trim=False)
            case DecimalType():
                return parse_decimal(self._plain_number(text), data_type)
            case FractionalType():
                return self._plain_number(text).try_cast(data_type)
            case TimestampType():
                return self._parse_time(text)
            case BinaryType():
                is_hex = text.rlike(r"\A0[xX]\p{XDigit}*\z") & (F.length(text) % 2 == 0)
                return F.when(is_hex, F.unhex(F.substr(text, F.lit(3))))
            case ArrayType() | MapType() | StructType():
                return parse_collection(text, data_type, self.null_elements)
        return text.try_cast(data_type)

    def format(self, value: Column, data_type: DataType) -> Column:
        """Format a value as a CSV field string, preserving nulls."""
        match data_type:
            case BooleanType():
                return F.when(value, self.true_word).when(~value, self.false_word)
            case IntegralType() if self.thousands_separator:
                return self._local_number(F.format_number(value, 0))
            case DecimalType():
                return self._local_number(F.format_number(value, data_type.scale))
            case FractionalType():
                return self._local_number(value.cast("string"))
            case TimestampType():
                return format_utc(value, self.time_format)
            case BinaryType():
                return F.concat(F.lit("0x"), F.lower(F.hex(value)))
            case ArrayType() | MapType() | StructType():
                return F.to_json(value, {"timeZone": "UTC"})
        return value.cast("string")

    def _plain_number(self, text: Column) -> Column:
        return F.translate(text, self.decimal_separator + self.thousands_separator, ".")

    def _local_number(self, text: Column) -> Column:
        return F.translate(
            text, ".,", self.decimal_separator + self.thousands_separator
        )

    def _parse_time(self, text: Column) -> Column:
        if self.time_format == DEFAULT_TIME_FORMAT:
            return parse_iso_time(text)
        return F.coalesce(parse_utc(text, self.time_format), parse_iso_time(text))
