"""Expressions for cleaning and parsing text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    upper,
    url_decode,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tokens that represent missing values in exported files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+),'
_QUOTED_PART = r'^"([^"]*+(?:""[^"]*+)*+)"'


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace.

    Trimming by a character set is slow, so it is skipped in the common case where the text starts
    and ends with a visible ASCII character.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def normalize_zone(code: Column) -> Column:
    """Normalize a zone code to the trimmed, uppercase form used by the model."""
    return upper(strip(code))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null. Padded tokens and whitespace-only text are kept."""
    return when(~text.isin(*MISSING_TOKENS), text)


def split_list(text: Column) -> Column:
    """Split a comma-separated list into trimmed, non-empty items, preserving order."""
    return array_remove(transform(split(text, ","), strip), "")


def percent_decode(text: Column) -> Column:
    """Decode percent-escapes such as ``%2F`` in a path, preserving literal plus signs."""
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def split_csv(line: Column) -> Column:
    """Split one CSV record into fields, preserving quotes. Use :func:`unquote` to remove them."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD))
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a CSV field and unescape doubled quotes."""
    unquoted = replace(regexp_replace(field, _QUOTED_PART, "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
