"""Small helpers that the training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# Words are runs of characters other than the six ASCII white-space ones.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def column(df: DataFrame, name: str) -> Column:
    """Column ``name`` of exactly this frame, whatever characters the name has."""
    return df["`" + name.replace("`", "``") + "`"]


def rows_with_id(df: DataFrame, ids: DataFrame, id_col: str = "doc_id", anti: bool = False) -> DataFrame:
    """Rows of ``df`` whose id is (or, with ``anti``, is not) in the only column of ``ids``; columns stay as they are."""
    key = ids.columns[0]
    return df.join(ids, column(df, id_col) == column(ids, key), "left_anti" if anti else "left_semi")
