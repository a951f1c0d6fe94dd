"""Record serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_json(fields: list[str]) -> Column:
    """A JSON object text with exactly ``fields`` as keys; null values are written as JSON
    null and non-ASCII text is written as itself."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
