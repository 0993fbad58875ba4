"""Text normalisation for tolerant matching of titles and artist credits."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_one(text: str | None) -> str | None:
    """Unicode NFC, trimmed, inner white space collapsed to one space, lower case."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


@F.pandas_udf(T.StringType())
def normalize_text(texts: pd.Series) -> pd.Series:
    """Vectorised ``normalize_one``; Spark has no Unicode normalisation of its own."""
    return texts.map(normalize_one, na_action="ignore")


def main_credit(normalized: Column) -> Column:
    """The part of a normalised artist credit before ' feat. ' (the whole credit if none)."""
    return F.substring_index(normalized, " feat. ", 1)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
