"""Helpers for feature lines in the format ``source`` or ``source ||| target ||| ...``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    position,
    regexp_count,
    replace,
    substr,
    substring_index,
    when,
)

from pairsift.functions.columns import ColumnOrName, as_column

FIELD_SEPARATOR = "|||"

# Characters trimmed from fields: space and the control characters U+0000 to U+001F.
PADDING = "".join(map(chr, range(0x21)))


def source_field(line: ColumnOrName) -> Column:
    """Return the trimmed first field of a line."""
    return btrim(substring_index(line, FIELD_SEPARATOR, 1), lit(PADDING))


def target_field(line: ColumnOrName) -> Column:
    """Return the trimmed second field of a line, or an empty string if it is missing."""
    start = length(substring_index(line, FIELD_SEPARATOR, 1)) + (
        len(FIELD_SEPARATOR) + 1
    )
    return source_field(substr(line, start))


def format_feature_line(src_phrase: ColumnOrName, trg_phrase: ColumnOrName) -> Column:
    """Format a feature as a line that parses back to the same feature."""
    return concat_ws(f" {FIELD_SEPARATOR} ", src_phrase, nullif(trg_phrase, lit("")))


def has_irregular_whitespace(phrase: ColumnOrName) -> Column:
    """Check for whitespace other than single spaces, which prevents a phrase from matching."""
    return as_column(phrase).rlike(r"  |[\p{javaWhitespace}&&[^ ]]")


def pad_with_spaces(phrase: ColumnOrName) -> Column:
    """Add a space at each end so that substring matches respect token boundaries."""
    return concat(lit(" "), phrase, lit(" "))


def count_occurrences(text: ColumnOrName, phrase: ColumnOrName) -> Column:
    """Count occurrences of `phrase` in `text`, including overlapping ones.

    `text` must be padded with :func:`pad_with_spaces` and contain the phrase at least once.
    """
    second_pos = position(
        pad_with_spaces(phrase), text, position(pad_with_spaces(phrase), text) + 1
    )
    escaped = replace(phrase, lit(r"\E"), lit(r"\E\\E\Q"))
    pattern = concat(lit(r" (?=\Q"), escaped, lit(r"\E )"))
    return when(second_pos > 0, regexp_count(text, pattern)).otherwise(1)


def language_tag(path: ColumnOrName) -> Column:
    """Return the text after the last dot in a file name, or the whole name if it has no dot."""
    return substring_index(path, ".", -1)
