"""Name columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str = "firstName", last: Column | str = "lastName") -> Column:
    """First and last name joined by a space; NULL when either is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)
