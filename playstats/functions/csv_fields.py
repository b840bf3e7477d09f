"""Column expressions that parse CSV lines held as text.

Everything is a built-in Spark expression (Java regular expressions and
higher-order array functions), so parsing runs inside code generation with no
Python worker.

Rules: fields split on commas outside double quotes; a quote opens or closes a
quoted stretch, and a stretch left open runs to the end of the line. A field
enclosed in quotes loses them and a doubled quote inside becomes one; any other
field is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: runs of ordinary characters or quoted
# stretches (closed by a quote or by the end of the line). Possessive
# quantifiers keep matching linear and the stack shallow on long lines. Every
# match starts with its comma, so no field is ever an empty match.
_FIELD_AFTER_COMMA = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'
_ENCLOSED = r'(?s)^"(.*)"\z'
_TIMESTAMP = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
_INTEGER = r"^-?[0-9]+\z"


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    """Drop one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(line, "\\A\ufeff", "")


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; other fields unchanged."""
    enclosed = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(F.regexp_extract(field, _ENCLOSED, 1), '""', '"')
    return F.when(enclosed, inner).otherwise(field)


def split_fields(text: Column) -> Column:
    """The unquoted fields of one CSV line, as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_AFTER_COMMA), 1)
    return F.transform(raw, unquote)


def field_by_name(fields: Column, header: Column, name: str) -> Column:
    """The field whose header name is ``name``; NULL if the header lacks it or it is empty."""
    idx = F.array_position(header, F.lit(name))
    value = F.when(idx > 0, F.try_element_at(fields, idx.cast("int")))
    return F.when(value != "", value)


def strict_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real wall-clock time, as TIMESTAMP_NTZ; else NULL."""
    part = [F.regexp_extract(text, _TIMESTAMP, i).try_cast("int") for i in range(1, 7)]
    valid = text.rlike(_TIMESTAMP) & (part[5] < 60)
    return F.when(valid, F.try_make_timestamp_ntz(*part))


def strict_int(text: Column) -> Column:
    """Digits with an optional leading minus that fit an int; else NULL."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))
