"""Tokenization, social media entity extraction and byte-length truncation."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The # and @ prefixes include their full-width forms, U+FF03 and U+FF20. Each pattern matches the
# prefix and then looks behind one character, which is a surrogate pair in Java if outside the BMP.
HASHTAG = r"[#＃](?<![\p{L}\p{N}_&/]{1,2}.)([\p{N}_]*+\p{L}[\p{L}\p{N}_]*)"
MENTION = r"[@＠](?<![\p{L}\p{N}_]{1,2}.)([A-Za-z0-9_]{1,20})"
URL = r"(https?://(?:\S*[^\s.,!?)])?)"
WORD_SEPARATOR = r"[^\p{L}\p{N}_]+"

# Delimiters for word counts: space, double quote, comma, parentheses and asterisk.
TOKEN_DELIMITERS = ' ",()*'


def empty_if_null(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def find_all(text: Column, pattern: str) -> Column:
    """Extract capture group 1 of every match, in order. Returns an empty array for null input."""
    return empty_if_null(F.regexp_extract_all(text, F.lit(pattern), 1))


def hashtags(text: Column) -> Column:
    """Extract hashtags without the # prefix.

    A hashtag must contain a letter. `a#b`, `&#39;` and `/#top` do not match.
    """
    return find_all(text, HASHTAG)


def mentions(text: Column) -> Column:
    """Extract mentions without the @ prefix, truncated to 20 characters. Skips email addresses."""
    return find_all(text, MENTION)


def urls(text: Column) -> Column:
    """Extract HTTP(S) URLs, excluding trailing sentence punctuation."""
    return find_all(text, URL)


def tokens(text: Column, delimiters: str = TOKEN_DELIMITERS) -> Column:
    """Split text on any character in `delimiters`, dropping empty tokens."""
    return empty_if_null(
        F.array_remove(F.split(text, f"[{re.escape(delimiters)}]"), "")
    )


def word_sequence(text: Column) -> Column:
    """Extract words (runs of letters, numbers and underscores) and join them with single spaces."""
    return F.trim(F.regexp_replace(text, WORD_SEPARATOR, " "))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words.

    Words are extracted first, because lowercasing can add a combining mark that would split a word.
    """
    return empty_if_null(F.array_remove(F.split(F.lower(word_sequence(text)), " "), ""))


def has_content(text: Column) -> Column:
    """Check whether text has anything besides spaces and control characters; false for null."""
    return text.isNotNull() & text.rlike(r"[^\x00-\x20]")


def printed_list(text: Column) -> Column:
    """Extract the non-empty items of a stringified Python list, such as `[u'a', u'b']`."""
    return F.array_remove(find_all(text, "'([^']*)'"), "")


def printed_list_tokens(text: Column) -> Column:
    """Split a stringified list on commas, preserving quotes, prefixes and spaces."""
    return tokens(F.translate(text, "[]", ""), ",")


def decode_bytes(data: Column, charset: str) -> Column:
    """Decode bytes to a string. Invalid UTF-8 becomes U+FFFD instead of failing the job."""
    if charset.upper() == "UTF-8":
        return F.make_valid_utf8(data.cast("string"))
    return F.decode(data.cast("binary"), charset)


def truncate_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate text to at most `max_bytes` UTF-8 bytes without splitting a code point."""
    encoded = text.cast("binary")
    # A code point is at most four bytes, so one of four consecutive lengths ends on a boundary.
    prefixes = [
        F.substring(encoded, 1, max_bytes - offset).cast("string")
        for offset in range(4)
    ]
    truncated = F.coalesce(*map(F.try_validate_utf8, prefixes))
    return F.when(F.octet_length(text) <= max_bytes, text).otherwise(truncated)
