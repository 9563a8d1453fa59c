"""Text helpers that Spark's built-in functions do not cover."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F, types as T


def _kind(variant, catalog) -> str:
    if variant is None:
        return "null"
    if catalog is None:
        return "other"
    a, b = unicodedata.normalize("NFC", variant), unicodedata.normalize("NFC", catalog)
    if a == b:
        return "unicode_form"
    if a.strip().casefold() == b.strip().casefold():
        return "case_or_space"
    return "other"


@F.pandas_udf(T.StringType())
def classify_name_variant(variant: pd.Series, catalog: pd.Series) -> pd.Series:
    """'null', 'unicode_form' (equal after NFC), 'case_or_space' (equal after NFC, trim and
    case folding) or 'other'."""
    return pd.Series([_kind(v, c) for v, c in zip(variant, catalog)], dtype=object)
