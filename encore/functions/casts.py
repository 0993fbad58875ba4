"""Typing of landed and raw records into the staging schemas.

Two entry points with the same target types:

* ``type_events`` / ``type_songs`` take the landed tables, whose columns already
  carry JSON types (numbers as bigint/double). A value that does not fit its
  staging type fails the job (ANSI casts).
* ``typed_from_text`` takes the text of each JSON value (see
  ``encore.functions.json_text``) and casts it with ``try_cast``, reporting the
  first column whose value does not cast instead of failing, so that loads can
  quarantine bad lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import STAGING_EVENTS, STAGING_SONGS, TableSpec


def type_events(landed: DataFrame, length_type: str = "decimal(18,0)") -> DataFrame:
    """Landed activity log -> staging_events types, one row per input row.

    Strings are copied unchanged. ``ts`` becomes the decimal digits of its
    integer; ``userId`` '' becomes NULL; ``length`` is rounded half away from
    zero to a whole second (``decimal(18,0)``).
    """
    c = F.col
    return landed.select(
        c("artist").cast("string"),
        c("auth").cast("string"),
        c("firstName").cast("string"),
        c("gender").cast("string"),
        c("itemInSession").cast("int"),
        c("lastName").cast("string"),
        c("length").cast(length_type).alias("length"),
        c("level").cast("string"),
        c("location").cast("string"),
        c("method").cast("string"),
        c("page").cast("string"),
        c("registration").cast("double"),
        c("sessionId").cast("int"),
        c("song").cast("string"),
        c("status").cast("int"),
        c("ts").cast("bigint").cast("string").alias("ts"),
        c("userAgent").cast("string"),
        F.nullif(c("userId").cast("string"), F.lit("")).cast("int").alias("userId"),
    )


def type_songs(landed: DataFrame, duration_type: str = "decimal(18,0)") -> DataFrame:
    """Landed catalog records -> staging_songs types (decimals rounded half away from zero)."""
    return landed.select(
        [F.col(n).cast(duration_type if n == "duration" else t).alias(n) for n, t in STAGING_SONGS.columns]
    )


def _text_cast(text: Column, target: T.DataType) -> tuple[Column, Column]:
    """(typed value, failed flag) for one JSON value given as text.

    Strings are kept as they are. For other types '' and JSON null give NULL,
    and a value that does not cast is flagged. ``ts`` is stored as the digits
    of its integer, so it is cast through bigint.
    """
    if isinstance(target, T.StringType):
        return text, F.lit(False)
    blank = text.isNull() | (text == F.lit(""))
    typed = F.when(~blank, text.try_cast(target))
    return typed, (~blank) & typed.isNull()


def typed_from_text(texts: DataFrame, spec: TableSpec, text_cols: list[str],
                    integer_text: tuple[str, ...] = ()) -> DataFrame:
    """Cast text columns (in ``spec`` order) to the spec's types.

    Adds ``bad_column``: the name of the first column, in table order, whose
    value does not cast (NULL when every value casts). Columns listed in
    ``integer_text`` are string columns that must hold an integer (the
    staging ``ts``); they are checked through bigint and stored as its digits.
    """
    typed, fails = [], []
    for (name, dtype), tcol in zip(spec.columns, text_cols):
        t = F.col(tcol)
        if name in integer_text:
            as_int, failed = _text_cast(t, T.LongType())
            typed.append(as_int.cast("string").alias(name))
        else:
            value, failed = _text_cast(t, dtype)
            typed.append(value.alias(name))
        fails.append(F.when(failed, F.lit(name)))
    keep = [c for c in texts.columns if c not in text_cols]
    return texts.select(*keep, *typed, F.coalesce(*fails).alias("bad_column"))


def events_from_text(texts: DataFrame, text_cols: list[str]) -> DataFrame:
    return typed_from_text(texts, STAGING_EVENTS, text_cols, integer_text=("ts",))


def songs_from_text(texts: DataFrame, text_cols: list[str]) -> DataFrame:
    return typed_from_text(texts, STAGING_SONGS, text_cols)
