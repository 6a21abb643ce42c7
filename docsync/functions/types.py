"""The document type rules: coerce any schema to the types a document body holds.

* byte, short, int and long become long; float and double become double (a float widens
  exactly, so 0.1f becomes 0.10000000149011612);
* string stays string;
* timestamps, timestamps without zone (read as UTC) and dates (midnight UTC) become
  document time text;
* every other type (boolean, decimal, binary, arrays, maps, structs) is left as it is.

Null of any type stays null. The rules depend only on the schema, so one ``select`` is
generated from ``df.schema`` and runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

from docsync.functions.time import iso_gmt_text


def normalized(col: Column, data_type: DataType) -> Column:
    """One column coerced by the document type rules."""
    if isinstance(data_type, (ByteType, ShortType, IntegerType, LongType)):
        return col.cast("long")
    if isinstance(data_type, (FloatType, DoubleType)):
        return col.cast("double")
    if isinstance(data_type, (TimestampType, TimestampNTZType, DateType)):
        return iso_gmt_text(col, data_type)
    return col


def normalize_types(df: DataFrame) -> DataFrame:
    """Every column coerced by the document type rules; names and order unchanged."""
    return df.select(
        *[normalized(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]
    )


def document_body(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A JSON object of the (normalized) columns in schema order, nulls written as null,
    inside nested structs too."""
    cols = list(columns or df.columns)
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]), {"ignoreNullFields": "false"})
