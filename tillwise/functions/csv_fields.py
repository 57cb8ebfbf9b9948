"""Shared CSV grammar for parsing raw record text.

A quote opens a quoted field only at the start of the field. Inside it, a doubled quote is an
escaped quote and a lone quote closes it. Quotes elsewhere are literal, as is any text after the
closing quote.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'((?:"{_QUOTED_CONTENT})?+[^,]*+)'
_FIELD_IN_FILE = rf'(?:"{_QUOTED_CONTENT})?+[^,\n]*+'
_UNCLOSED_QUOTE = rf'^(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'


def split_file(text: str) -> str:
    """Return SQL that splits a file's content into raw records, including empty ones."""
    record_pattern = rf"({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)\n?"
    quoted_split = f"regexp_extract_all({text}, r'{record_pattern}')"
    return rf"""if(contains({text}, '"'), {quoted_split}, split({text}, '\n'))"""


def split_record(text: str) -> Column:
    """Split each record into an array of unquoted fields. Empty fields without quotes become null.

    Unlike ``from_csv``, this needs no schema, so it preserves each record's actual field count.
    """
    quoted_split = f"regexp_extract_all(',' || {text}, r',{_FIELD}')"
    simple_split = f"split({text}, ',')"
    return expr(
        f"""CASE WHEN contains({text}, '"') THEN transform({quoted_split}, field -> {_unquote("field")})
        WHEN contains(',' || {text} || ',', ',,') THEN transform({simple_split}, f -> if(f = '', NULL, f))
        ELSE {simple_split} END"""
    )


def first_field(text: str) -> Column:
    """Extract the first field as :func:`split_record` would, without parsing the rest."""
    return expr(_unquote(f"regexp_extract({text}, r'^{_FIELD}')"))


def ends_inside_quotes(line: str, starts_inside: bool = False) -> str:
    """Return a SQL predicate that checks whether a line ends inside a quoted field."""
    if starts_inside:
        return f"""(NOT contains({line}, '"') OR '"' || {line} RLIKE r'{_UNCLOSED_QUOTE}')"""
    return f"""(contains({line}, '"') AND {line} RLIKE r'{_UNCLOSED_QUOTE}')"""


def strip_carriage_return(record: str) -> str:
    """Return SQL that strips the trailing carriage return left by a CRLF line ending."""
    return (
        rf"if(endswith({record}, '\r'), left({record}, length({record}) - 1), {record})"
    )


def _unquote(field: str) -> str:
    pattern = rf'(?s)^"({_QUOTED_CONTENT})"?(.*)'
    content, suffix = (
        f"regexp_extract({field}, r'{pattern}', {group})" for group in (1, 2)
    )
    return f"""CASE WHEN startswith({field}, '"') THEN replace({content}, '""', '"') || {suffix}
        WHEN {field} != '' THEN {field} END"""
