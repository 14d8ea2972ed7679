"""Tokenize CSV text stored in a column.

`from_csv` maps fields by position and hides malformed quoting. Each archive reply has its own
header and must be audited line by line, so replies are split with these expressions instead.
"""

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'

# A quoted or unquoted field with no embedded commas or quotes.
_PLAIN_FIELD_PATTERN = r'(?:"[^",]*+"|[^",]*+)'


def split_non_blank_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty and whitespace-only lines."""
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.filter(lines, lambda line: line.rlike(r"(?U)\S"))


def line_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Returns null if a quote is unclosed."""
    # Fast path: most lines have only plain fields, where a simple split is several times faster.
    plain_fields = F.split(F.replace(line, F.lit('"')), ",")
    return F.when(_all_fields_match(line, _PLAIN_FIELD_PATTERN), plain_fields).when(
        ~has_unclosed_quote(line), leading_fields(line)
    )


def leading_fields(line: Column) -> Column:
    """Split a line into fields and unquote them, stopping at the first unclosed quote, if any."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    return F.transform(fields, _unquote)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line contains a quoted field with no closing quote."""
    return ~_all_fields_match(line, _FIELD_PATTERN)


def iter_records(lines: Iterable[str]) -> Iterator[str]:
    """Yield non-blank CSV records from lines that include their line terminators.

    Uses the same quoting rules as the column expressions in this module.
    """
    match_complete_record = re.compile(
        rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
    ).fullmatch
    buffer: list[str] = []
    for line in lines:
        ends_record = match_complete_record(f'"{line}' if buffer else line)
        buffer.append(line)
        if ends_record:
            record = "".join(buffer).rstrip("\r\n")
            buffer = []
            if record.strip():
                yield record
    if buffer:
        raise ValueError("the text ends inside a quoted field")


def _all_fields_match(line: Column, field: str) -> Column:
    return line.rlike(rf"\A{field}(?:,{field})*+\z")


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)
