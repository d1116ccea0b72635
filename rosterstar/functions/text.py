"""Text expressions: empty-to-null and normal forms of names and labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty_as_null(c: Column) -> Column:
    """An empty string becomes null, as it does after any CSV hop."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def strings_empty_as_null(df: DataFrame) -> DataFrame:
    """Map empty strings to null in every string column, keeping column order."""
    return df.select(
        [
            empty_as_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _fold(s: str | None, nfc: bool) -> str | None:
    if s is None:
        return None
    if nfc:
        s = unicodedata.normalize("NFC", s)
    return " ".join(s.split()).casefold()


@F.pandas_udf(T.StringType())
def folded_label(labels: pd.Series) -> pd.Series:
    """Label normal form: trimmed, inner white-space runs made one space, case folded.

    Spark has no Unicode case folding (``lower`` keeps 'ß', folding gives 'ss'),
    so this small helper runs vectorised over Arrow batches.
    """
    return labels.map(lambda s: _fold(s, nfc=False))


@F.pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Person-name normal form: white space collapsed, Unicode NFC, case folded; empty gives null."""
    out = names.map(lambda s: _fold(s, nfc=True))
    return out.where(out != "", None)
