"""Rows that travel whole through an operator, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def whole_row(df: DataFrame, without: tuple[str, ...] = ()) -> Column:
    """All columns of ``df`` but those named, as one struct ``row``."""
    names = [name.replace("`", "``") for name in df.columns if name not in without]
    return F.struct(*[F.col(f"`{name}`") for name in names]).alias("row")


def with_row(schema: str, rows: DataFrame) -> StructType:
    """``schema`` with the column ``row`` as ``rows`` has it, put first."""
    return StructType([StructField("row", rows.schema["row"].dataType), *StructType.fromDDL(schema).fields])
