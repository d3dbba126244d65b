"""Lenient numeric parsing of export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional sign and exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(text: Column) -> Column:
    """Surrounding white space is ignored; anything that is not a decimal number becomes null.

    Only plain decimals are accepted, so markers such as ``*`` or ``NA`` and suffixed forms such as
    ``3d`` give null instead of a value.
    """
    t = F.trim(text.cast("string"))
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))
