"""Text normalization for registry values.

Spark SQL has no Unicode normalization function, so composition to NFC runs in an
Arrow-batched pandas UDF; the rest (white space, case) stays in JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC composition; null stays null."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def squeeze_spaces(c: Column) -> Column:
    """Trim and turn every inner run of white space into one space."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)\s+", " "), r"\A | \z", "")


def normalize_text(c: Column | str, upper: bool = True) -> Column:
    """NFC, trimmed, single spaces and, by default, upper case. Null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    out = squeeze_spaces(nfc(col))
    return F.upper(out) if upper else out


def digits_only(c: Column | str) -> Column:
    """Remove every character other than ASCII 0-9."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, "[^0-9]", "")
