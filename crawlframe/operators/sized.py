"""Broadcasts that depend on a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.session import work_dir

#: Bytes of text and columns up to which a side of a join is sent to every task.
MOST_BYTES = 32 << 20


def measured(rows: DataFrame, most_bytes: int = MOST_BYTES) -> tuple[DataFrame, bool]:
    """``rows``, computed once, and whether they are few enough to be sent to every task.

    If so, they are marked for a broadcast, so the other side of a join stays where it is stored.
    """
    work_dir(rows.sparkSession)
    rows = rows.checkpoint()
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in rows.dtypes if kind in ("string", "binary")]
    size = rows.agg(F.sum(sum(texts, F.lit(32 * len(rows.columns)).cast("long")))).first()[0] or 0
    return (F.broadcast(rows), True) if size <= most_bytes else (rows, False)
