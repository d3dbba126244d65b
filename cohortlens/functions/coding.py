"""Coded fields: checkbox groups, code-to-label lookups and alternative columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checkbox_labels(boxes) -> Column:
    """Comma-joined labels of the ticked boxes, in box order.

    ``boxes`` is a sequence of (column, label). A box equal to 1 contributes its label; 0 and null
    contribute nothing; any other value appears as its own number. Nothing ticked gives null.
    """
    parts = []
    for col, label in boxes:
        c = F.col(col)
        parts.append(
            F.when(c == 1, F.lit(label)).when(c != 0, c.cast("string"))
        )
    return F.nullif(F.concat_ws(",", *parts), F.lit(""))


def single_or_several(boxes, several_label: str) -> Column:
    """The one ticked label, ``several_label`` when more than one box equals 1, null for none."""
    ticked = [F.when(F.col(col) == 1, F.lit(label)) for col, label in boxes]
    arr = F.array_compact(F.array(*ticked))
    return F.when(F.size(arr) > 1, F.lit(several_label)).when(F.size(arr) == 1, arr[0])


def code_label(code: Column, field: str, labels: Column) -> Column:
    """Label of ``code`` for ``field`` from a map column keyed by ``field || '|' || code``.

    The code is written as an integer before the lookup; unknown codes and nulls give null.
    """
    key = F.concat(F.lit(field + "|"), code.try_cast("bigint").cast("string"))
    return F.try_element_at(labels, key)


def value_of_single_filled(cols) -> Column:
    """The value of the one non-null column; null if none or several are filled."""
    filled = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return F.when(filled == 1, F.coalesce(*[F.col(c) for c in cols]))
