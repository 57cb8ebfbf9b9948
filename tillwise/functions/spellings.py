"""Parsing rules for CSV cell values, shared by schema inference and loading.

Spark's casts are too lenient for type inference (they accept ``y`` as a boolean, ``4d`` as a number
and ``2024`` as a date), so text is validated against a regex before it is cast. The functions take
and return SQL strings, so a table of any width can be converted in a single Spark call. All except
:func:`trim_to_null` expect trimmed text, and the parsers return null if the format does not match.
"""

from tillwise.functions.money import AMOUNT_TYPE
from tillwise.functions.text import WHITE_SPACE

# Accepted boolean literals, case-insensitive.
_TRUE = "(?i)true|yes|t|1"
_FALSE = "(?i)false|no|f|0"

_INTEGER = "[+-]?[0-9]++"
_DECIMAL = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)"
_SCIENTIFIC = f"{_DECIMAL}[eE]{_INTEGER}"
# Values that are zero or underflow to zero. A cast would reject these or take minutes to round them.
_UNDERFLOW = "[+-]?[0.]++[eE].*|.*[eE]-0*+[0-9]{6,}"

# Dates are year-month-day or day/month/year. Times have second precision and no time zone.
_YEAR = "(?!0000)[0-9]{4}"
_YEAR_FIRST = f"{_YEAR}-[0-9][0-9]?-[0-9][0-9]?"
_DAY_FIRST = f"([0-9][0-9]?)/([0-9][0-9]?)/({_YEAR})"
_TIME = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"


def trim_to_null(cell: str) -> str:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    trim_chars = "".join(f"\\u{ord(char):04x}" for char in WHITE_SPACE)
    # Fast path: most cells start and end with visible ASCII, and checking is much cheaper than trimming.
    is_trimmed = (
        f"{cell} >= '!' AND {cell} < '~' AND ascii(right({cell}, 1)) BETWEEN 33 AND 126"
    )
    return f"if({is_trimmed}, {cell}, nullif(btrim({cell}, '{trim_chars}'), ''))"


def as_boolean(text: str) -> str:
    return f"CASE WHEN {_full_match(text, _TRUE)} THEN true WHEN {_full_match(text, _FALSE)} THEN false END"


def as_bigint(text: str) -> str:
    return (
        f"CASE WHEN {_full_match(text, _INTEGER)} THEN try_cast({text} AS bigint) END"
    )


def as_int(text: str) -> str:
    return f"CASE WHEN {_full_match(text, _INTEGER)} THEN try_cast({text} AS int) END"


def is_fraction(text: str) -> str:
    """Check whether the text is a number with a decimal point or exponent, of any magnitude."""
    return _full_match(text, f"(?!{_INTEGER}$){_DECIMAL}(?:[eE]{_INTEGER})?")


def as_amount(text: str) -> str:
    """Parse a decimal, rounding half away from zero to four places. Return null on overflow."""
    cast_expr = f"try_cast({text} AS {AMOUNT_TYPE})"
    return (
        f"CASE WHEN {_full_match(text, _DECIMAL)} THEN {cast_expr}"
        f" WHEN {_full_match(text, _SCIENTIFIC)} THEN if({_full_match(text, _UNDERFLOW)}, 0, {cast_expr}) END"
    )


def as_date(text: str) -> str:
    return _parse_datetime(text, "date", _YEAR_FIRST, _DAY_FIRST)


def as_timestamp(text: str) -> str:
    return _parse_datetime(
        text, "timestamp_ntz", f"{_YEAR_FIRST}[ T]{_TIME}", f"{_DAY_FIRST} {_TIME}"
    )


def _parse_datetime(
    text: str, spark_type: str, year_first_pattern: str, day_first_pattern: str
) -> str:
    reordered = f"regexp_replace({text}, '^{_DAY_FIRST}', '$3-$2-$1')"
    return (
        f"try_cast(CASE WHEN {_full_match(text, year_first_pattern)} THEN {text}"
        f" WHEN {_full_match(text, day_first_pattern)} THEN {reordered} END AS {spark_type})"
    )


def _full_match(text: str, pattern: str) -> str:
    return f"({text} RLIKE r'^(?:{pattern})\\z')"
