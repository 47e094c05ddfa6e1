"""Splitting delimited lines and reading their fields.

Lines are split the way a JVM ``String.split`` does it: on a literal
delimiter, keeping leading and inner empty fields but dropping trailing empty
ones. A line made only of delimiters therefore has no fields, while an empty
line has one empty field. Spark's ``split`` takes a regular expression and
keeps trailing empties, so the delimiter is quoted and trailing delimiters are
stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer is optional sign plus ASCII digits, nothing else. (A pattern that ends in
# $ would also accept a final line ending.)
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


# Characters that a one-character Java pattern must escape.
_REGEX_SPECIALS = ".$|()[{^?*+\\"


def _quoted(delimiter: str) -> str:
    return r"\Q" + delimiter + r"\E"


def split_pattern(delimiter: str) -> str:
    """The delimiter as a pattern that Java splits without compiling a regular
    expression per row: the character itself, or backslash and the
    character when it is special."""
    if len(delimiter) != 1:
        return _quoted(delimiter)
    return "\\" + delimiter if delimiter in _REGEX_SPECIALS else delimiter


def split_fields(line: Column | str, delimiter: str) -> Column:
    """Array of fields of ``line`` split on the literal ``delimiter``,
    trailing empty fields dropped."""
    line = F.col(line) if isinstance(line, str) else line
    quoted = _quoted(delimiter)
    return (F.when(line.isNull(), F.lit(None))
            .when(line.rlike(f"^(?:{quoted})+\\z"), F.array().cast("array<string>"))
            .otherwise(F.split(F.regexp_replace(line, f"(?:{quoted})+\\z", ""), split_pattern(delimiter))))


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split line; null when the line is too short."""
    return F.get(fields, index)


def strict_int(text: Column) -> Column:
    """32-bit integer of text that is exactly an optional sign and ASCII
    digits; null for anything else, including overflow."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def text_before(text: Column, marker: str) -> Column:
    """Text up to the first ``marker``; the whole text when it has none."""
    return F.substring_index(text, marker, 1)
