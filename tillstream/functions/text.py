"""Text renderings used by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_timestamp(ts: Column) -> Column:
    """Render a timestamp as ``YYYY-MM-DDTHH:MM:SS``.

    Casting to string keeps a ``timestamp_ntz`` as its wall-clock value;
    ``date_format`` would pass it through the session time zone.
    """
    return F.regexp_replace(ts.cast("string"), " ", "T")
