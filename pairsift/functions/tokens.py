"""Three tokenisation schemes.

All three give the same result on words separated by single spaces, and none of them normalises
case, punctuation or Unicode form.

* *Tokens* are runs of non-whitespace characters, used for phrase matching.
* *Pieces* come from splitting on single spaces, and are used for sizes and word counts.
* *Seed pieces* are the pieces of a stripped line, used to build seed n-grams.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    when,
)

from pairsift.functions.columns import ColumnOrName, as_column

# Matches one token character, including no-break spaces, U+0085 and U+200B. The named
# character class is about ten times faster than the equivalent explicit ranges.
TOKEN_CHARACTER = r"\P{javaWhitespace}"

# All Unicode whitespace, including no-break spaces, plus the separators U+001C to U+001F.
STRIP_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def whitespace_tokens(text: ColumnOrName) -> Column:
    """Split text on whitespace. Null or blank text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(f"{TOKEN_CHARACTER}+"), 0)


def space_tokens(text: ColumnOrName) -> Column:
    """Split text on single spaces, keeping empty pieces except trailing ones.

    An empty string yields one empty piece. Null or space-only text yields an empty array.
    """
    text = as_column(text)
    trimmed = rtrim(text)
    return when((trimmed != "") | (text == ""), split(trimmed, " ")).otherwise(array())


def piece_count(text: ColumnOrName) -> Column:
    """Return the length of :func:`space_tokens` by counting spaces instead of splitting."""
    trimmed_len = octet_length(rtrim(text))
    n_spaces = trimmed_len - octet_length(replace(text, lit(" ")))
    return (
        when(trimmed_len > 0, n_spaces + 1).when(as_column(text) == "", 1).otherwise(0)
    )


def seed_tokens(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace and split on single spaces, keeping empty pieces."""
    return split(btrim(text, lit(STRIP_WHITESPACE)), " ")


def replace_with_spaces(text: ColumnOrName, characters: str) -> Column:
    """Replace each of `characters` with a single space."""
    text = as_column(text)
    for character in characters:
        text = replace(text, lit(character), lit(" "))
    return text
