"""JSON payload extraction.

Fields come from ``json_tuple``, which reads each payload once: strings lose quotes and
escapes, numbers keep their JSON text (decimals and exponents in shortest plain form),
nested values come back as compact JSON, and a repeated key gives its last non-null
value. A payload that is not one complete JSON object (truncated, array, scalar, empty)
yields all nulls; trailing text after a complete object is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_FIELDS = ("customer_id", "order_id", "created_at", "client")


def is_json_object(text: Column) -> Column:
    """True when the text holds one complete JSON object; null for null text."""
    return F.json_object_keys(text).isNotNull()


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add the costly column ``parsed`` as ``name``, evaluated once per row.

    It is a generator's output (one row in, one row out, like a lateral view), so the
    optimizer cannot copy it into the filters and columns that use it.
    """
    return df.select(*df.columns, F.inline(F.array(F.struct(parsed.alias(name)))))


def with_json_fields(
    df: DataFrame,
    text: str,
    names: Sequence[str] = ORDER_FIELDS,
    aliases: Sequence[str] | None = None,
) -> DataFrame:
    """Add one text column per key name, parsing each payload once."""
    return df.select(*df.columns, F.json_tuple(F.col(text), *names).alias(*(aliases or names)))
