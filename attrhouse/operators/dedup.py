"""Choosing one row per key.

``keep_last`` keeps the whole winning row of each key by an explicit total
order, as one aggregate: ``max`` of a struct whose leading fields are the
order columns and whose remaining fields are the rest of the row.  The
aggregate runs partial-then-final, so a key repeated on many rows (a
placeholder id) is reduced inside each map task before the shuffle, and the
winner is the same whatever the partitioning or retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Winner order of a monthly source row per (id, report_dt): latest write,
# then highest batch id, then greatest row hash (NULL lowest).
MONTHLY_WINNER = ("row_update_dtime", "loading_id", "row_hash_val")
# Winner order of a daily source row per (id, row_actual_from): an open or
# later end first, then the monthly order.
DAILY_WINNER = ("row_actual_to", "row_update_dtime", "loading_id", "row_hash_val")

MONTHLY_KEY = ("id", "report_dt")
DAILY_KEY = ("id", "row_actual_from")


def keep_last(df: DataFrame, key: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """One whole row per ``key``: the greatest by ``order`` (NULL lowest).

    Rows equal on every order column are tied; the rest of the row breaks the
    tie, so the result is deterministic.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    won = df.groupBy(*key).agg(F.max(packed).alias("_winner"))
    return won.select(*[F.col(k) for k in key], "_winner.*").select(*df.columns)


def keep_any(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One whole row per ``key``, which one left open (``dropDuplicates``)."""
    return df.dropDuplicates(list(key))
