"""Parsing of a typed position argument (as in ``int(text)`` after trimming)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_PATTERN = r"^[+-]?[0-9]+$"

# Beyond this many digits a position cannot be inside any table.
_MAX_DIGITS = 18


def parse_position(text: Column | str) -> tuple[Column, Column]:
    """(parsable, value) for a typed position.

    Optional sign then decimal digits after trimming white space; anything
    else is unparsable. A parsable position too long for a BIGINT becomes a
    huge value of its sign, so it resolves as out of range rather than as bad.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    t = F.regexp_replace(t, r"^\s+|\s+$", "")
    ok = t.isNotNull() & t.rlike(POSITION_PATTERN)
    digits = F.regexp_replace(t, r"^[+-]?0*", "")
    negative = t.startswith("-")
    too_long = F.length(digits) > _MAX_DIGITS
    big = F.when(negative, F.lit(-(10**_MAX_DIGITS))).otherwise(F.lit(10**_MAX_DIGITS))
    value = F.when(~ok, F.lit(None).cast("long")).when(too_long, big).otherwise(t.cast("long"))
    return ok, value


def parse_position_value(position: int | str) -> int:
    """Driver-side parse of one position; raises IndexError when unparsable."""
    if isinstance(position, bool):
        raise IndexError(f"position {position!r} is not an integer")
    if isinstance(position, int):
        return position
    if isinstance(position, str) and re.fullmatch(r"[+-]?[0-9]+", position.strip()):
        return int(position.strip())
    raise IndexError(f"position {position!r} is not an integer")
