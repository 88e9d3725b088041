"""Expressions for cleaning scraped text and parsing numbers from it."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus U+001C to U+001F. Spark's ``trim`` only removes ASCII spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches a leading token of ASCII digits and commas. The lookahead skips the whitespace check for most values.
_NUMBER_TOKEN = (
    rf"^(?:(?=[0-9])|[{WHITE_SPACE}]*+,*+)([0-9][0-9,]*+)(?: |[{WHITE_SPACE}]*+\z)"
)


def strip_text(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Zero-width characters are preserved."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def first_token(text: Column | str) -> Column:
    """Return the text before the first ASCII space. A non-breaking space is not a delimiter."""
    return F.substring_index(text, " ", 1)


def remove_commas(text: Column | str) -> Column:
    """Remove all commas."""
    return F.replace(text, F.lit(","), F.lit(""))


def default_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def amount_text(text: Column | str) -> Column:
    """Strip the unit and thousands separators without validating: ' 450,000 ZUL' becomes '450000'."""
    return remove_commas(first_token(strip_text(text)))


def to_number(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse the amount (see ``amount_text``) as a number. Return null unless it is ASCII digits that fit the type."""
    return empty_to_null(
        remove_commas(F.regexp_extract(text, _NUMBER_TOKEN, 1))
    ).try_cast(data_type)


def has_text(*columns: str) -> Column:
    """Return whether all the columns are non-null and non-empty."""
    return reduce(and_, (default_empty(column) != "" for column in columns))


def fold_spelling(text: Column | str) -> Column:
    """Normalize text to lowercase letters and digits so that spelling variants compare equal."""
    # The collation enforces Unicode case rules regardless of the system locale.
    lowered = F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")
    return F.regexp_replace(lowered, r"[^\p{L}\p{Nd}]+", "")
