"""Split CSV records into string fields.

This module avoids `from_csv`, which cannot distinguish an empty field from a missing one and,
after a record containing U+FFFF, misparses subsequent records in the same task.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Quoting:
    """CSV delimiter and quoting rules. A quote inside an unquoted field is treated as a literal."""

    delimiter: str = ","
    quote: str = '"'
    escape: str = '"'

    def split(self, record: Column) -> Column:
        """Split a record into raw fields, keeping quotes. An empty record has one empty field."""
        pattern = self._pattern("((?:{quote}{body}{quote})?+[^{end}]*+){end}")
        return F.regexp_extract_all(
            F.concat(record, F.lit(self.delimiter)), F.lit(pattern), 1
        )

    def field_text(self, fields: Column, index: int) -> Column:
        """Unquote and unescape one field from `split`. Returns '' if it is empty or missing."""
        field = F.get(fields, index)
        unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
        unescaped = F.regexp_replace(
            unquoted, self._pattern("{escape}([{quote}{escape}])"), "$1"
        )
        is_quoted = field.startswith(self.quote) & field.endswith(self.quote)
        return F.coalesce(F.when(is_quoted, unescaped), field, F.lit(""))

    def is_whole(self, text: Column) -> Column:
        """Check whether every quoted field closes right before a delimiter or the end of input."""
        pattern = self._pattern(r"\A(?:{field}{end})*+{field}\r*+\z")
        return ~text.contains(self.quote) | text.rlike(pattern)

    def ends_open(self, text: Column) -> Column:
        """Check whether an otherwise well-formed record ends in an unterminated quoted field."""
        pattern = self._pattern(r"\A(?:{field}{end})*+{quote}{body}{pending}\z")
        return text.contains(self.quote) & text.rlike(pattern)

    def _pattern(self, template: str) -> str:
        delimiter, quote, escape = map(
            re.escape, (self.delimiter, self.quote, self.escape)
        )
        escape_seq, trailing_escape = (
            (quote * 2, "") if escape == quote else (f"{escape}.", f"{escape}?")
        )
        body = f"(?:[^{quote}{escape}]++|{escape_seq})*+"
        field = f"(?:{quote}{body}{quote}|(?!{quote})[^{delimiter}]*+)"
        fragments = {
            "end": delimiter,
            "quote": quote,
            "escape": escape,
            "pending": trailing_escape,
        }
        return "(?s)" + template.format(**fragments, body=body, field=field)
