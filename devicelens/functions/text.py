"""Text keys and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_key(a: Column | str, b: Column | str, sep: str = "") -> Column:
    """Join two strings; null when either is null.

    With the default empty separator ``'ab' + 'c'`` equals ``'a' + 'bc'``,
    the combined brand + model key the models are trained on.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    if sep:
        return F.concat(a, F.lit(sep), b)
    return F.concat(a, b)


def to_category(c: Column | str) -> Column:
    """Render a numeric id as text so it encodes as a category; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def class_column_name(label: str) -> str:
    """Output column of a class label: lower case, '-' as '_', '+' as '_up'.

    ``'F-24'`` becomes ``'f_24'``, ``'M45+'`` becomes ``'m45_up'``.
    """
    return label.lower().replace("-", "_").replace("+", "_up")
