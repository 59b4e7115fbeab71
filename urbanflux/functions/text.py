"""Text helpers: CSV fields of a raw line, zero padding, integer fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a comma: a quoted field (a doubled quote
# inside stands for one quote) or unquoted text up to the next comma. Possessive
# quantifiers keep the match linear on long remark fields.
_CSV_TOKEN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# A line whose fields are all in quotes, with no quote inside one.
_ALL_QUOTED = r'^"[^"]*+"(?:,"[^"]*+")*+$'

# An optional sign followed by digits, white space around allowed.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def csv_tokens(line: Column) -> Column:
    """The raw fields of a CSV line, quotes still on, as an array (one pass of one regex).

    A comma is put before the line, so that an empty first field is seen like any other.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_TOKEN), 1)


def csv_width(line: Column) -> Column:
    """Number of fields of a CSV line, as :func:`csv_tokens` finds them.

    Where all fields are plainly quoted, quotes are counted and no field is taken out.
    """
    quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))
    return F.when(line.rlike(_ALL_QUOTED), F.shiftright(quotes, 1)).otherwise(F.size(csv_tokens(line)))


def unquote(token: Column) -> Column:
    """Value of a raw CSV field: outer quotes removed and doubled quotes made single."""
    n = F.length(token)
    quoted = token.startswith(F.lit('"')) & token.endswith(F.lit('"')) & (n >= 2)
    inner = F.replace(F.substr(token, F.lit(2), n - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(token)


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer texts are kept whole, never cut."""
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def integer_field(group: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a comma-packed group as a long.

    Null when the group or field is missing or the field is not an optional
    sign followed by digits (white space around it allowed).
    """
    field = F.get(F.split(group, ","), index)
    return F.when(field.rlike(_INTEGER_TEXT), field.try_cast("long"))
