"""Strict number parsing for sensor payloads and request fields.

Spark's ``try_cast`` alone also accepts ``NaN``, ``Infinity`` and suffixes
such as ``12d``; readings accept only finite ASCII decimal numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Finite decimal number: optional sign, digits with an optional fraction
# ("61." and ".5" count), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strip_blanks(c: Column) -> Column:
    return F.btrim(c, F.lit(" \t\r\n"))


def decimal_text_to_double(c: Column) -> Column:
    """Parse text that, trimmed, is a finite decimal number; NULL otherwise.

    Java's decimal grammar (sign, digits with optional fraction, optional
    exponent) is the same as ``DECIMAL_PATTERN``; what the cast accepts beyond
    it (``NaN``, ``Infinity``, hex, ``d``/``f`` suffixes, non-ASCII digits)
    always carries a character outside ``0-9 + - . e E``. So a search for such
    a character plus ``try_cast`` decides like the pattern, at less cost.
    """
    t = strip_blanks(c)
    value = t.try_cast("double")
    return F.when(~t.rlike("[^0-9+.eE-]") & (F.abs(value) < F.lit(float("inf"))), value)
