"""Helpers for trimming whitespace and normalizing free-form names into database identifiers."""

import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_identifier(name: Column | str) -> Column:
    """Lowercase a name and join its alphanumeric tokens with underscores.

    A name with no tokens becomes ``col``, and a leading digit is prefixed with ``col_``. Digits
    follow the Unicode definition, which includes ``7``, ``²`` and ``①``, but not ``½``.
    """
    tokens = regexp_extract_all(lower(name), lit(r"[\p{L}\p{N}]+"), 0)
    joined = array_join(tokens, "_")
    return when(joined == "", "col").otherwise(
        regexp_replace(joined, _leading_digit_pattern(), "col_")
    )


def identifier_of(name: str) -> str:
    """Normalize a header or file name. Pure Python equivalent of :func:`normalize_identifier`."""
    tokens = re.findall(r"[^\W_]+", name.lower())
    return "_".join(
        tokens if tokens and not tokens[0][0].isdigit() else ["col", *tokens]
    )


def normalize_header(header_field: str) -> str:
    """Trim and lowercase a header field for matching against key naming conventions."""
    return header_field.strip(WHITE_SPACE).lower()


@cache
def _leading_digit_pattern() -> str:
    """Build a regex that matches the start of a string beginning with a Unicode digit.

    Java only has a character class for decimal digits, so the other digits are listed explicitly.
    They are all in the first two Unicode planes.
    """
    non_decimal_digits = "".join(
        c for c in map(chr, range(0x20000)) if c.isdigit() and not c.isdecimal()
    )
    return rf"^(?=[\p{{Nd}}{non_decimal_digits}])"
