"""Strict parsing of semicolon-separated lines.

Spark's CSV parser tolerates stray quotes and reads ``1e3`` or ``" 7"`` as numbers. Deliveries need
strict validation, so they are split with regular expressions. All variable-length quantifiers are
possessive, so matching takes linear time and constant stack space regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or separators.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^";]*+)'

# Strings that suppliers use for a missing numeric value.
NULL_MARKERS = ("", "NA", "NaN")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Return null if it has a stray or unclosed quote."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(f"({_FIELD_PATTERN});"), 1
    )
    well_formed = matches(line, f"{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+")
    return F.when(~line.contains('"'), F.split(line, ";")).when(
        well_formed, F.transform(raw_fields, _unquote)
    )


def is_year(field: Column) -> Column:
    """Check whether the field is exactly four digits."""
    return matches(field, "[0-9]{4}")


def is_numeric_or_missing(field: Column) -> Column:
    """Check whether the field is a plain decimal number or a null marker."""
    return field.isin(*NULL_MARKERS) | matches(field, r"-?[0-9]++(?:\.[0-9]++)?")


def parse_numeric(field: Column) -> Column:
    """Cast a field that passes ``is_numeric_or_missing`` to double. Null markers become null."""
    return F.when(~field.isin(*NULL_MARKERS), field.try_cast("double"))
