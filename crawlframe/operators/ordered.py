"""Ordered scans within groups that stay parallel when one group holds most rows.

A per-group running computation (position, running maximum, previous row) is usually a
window partitioned by the group, which sends a whole group to one task: a host with a
third of the frontier would be one task. Here the rows are range-partitioned on
(group, order) instead, so Spark's sampled range bounds split a hot group across many
partitions. Each partition is scanned in order once (an Arrow-batched pass that
carries its state from batch to batch), giving every row its position, running
maximum and predecessor within its (partition, group) segment. One small row per
segment then carries offsets across partition boundaries: a window over segments of
the same group, at most (partitions + groups) rows, whatever the skew. Only groups that
span partitions need offsets (at most two segments per partition), so those are
broadcast back to the scanned rows, which never shuffle again.

The scanned rows are checkpointed to the shared checkpoint folder before the two uses
(segment summary and final join), so a lost executor never recomputes a different
partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.session import work_dir

_PID = "_seg_pid"
_IDX = "_seg_idx"
_PMAX = "_seg_pmax"
_PREV = "_seg_prev"


_START = object()


def _local_scan(group_col: str, value_col: str | None, step_col: str | None, prev_col: str | None):
    """Per-partition pass: position in segment, running max of value - pos * step, and the
    previous row's ``prev_col`` within the segment (NULL for a segment's first row)."""

    def run(batches):
        cur_group, cur_idx, cur_max, cur_prev = _START, -1, None, None
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                yield pdf.assign(**{_IDX: pd.Series(dtype="int64"), _PMAX: pd.Series(dtype="int64"),
                                    _PREV: pd.Series(dtype="Int64")})
                continue
            groups = pdf[group_col].to_numpy(dtype=object)
            new_seg = np.empty(n, dtype=bool)
            new_seg[0] = cur_group is _START or groups[0] != cur_group
            new_seg[1:] = groups[1:] != groups[:-1]
            seg_start = np.maximum.accumulate(np.where(new_seg, np.arange(n), 0))
            idx = np.arange(n, dtype=np.int64) - seg_start
            # Rows of the batch's first segment may continue the previous batch's segment.
            carried = (seg_start == 0) & (not new_seg[0])
            idx = np.where(carried, idx + cur_idx + 1, idx)
            seg_id = np.cumsum(new_seg)
            if value_col is not None:
                a = pdf[value_col].to_numpy(dtype=np.int64)
                step = (pdf[step_col].to_numpy(dtype=np.int64) if step_col
                        else np.zeros(n, dtype=np.int64))
                with np.errstate(over="ignore"):
                    pm = pd.Series(a - idx * step).groupby(seg_id).cummax().to_numpy(dtype=np.int64)
                if cur_max is not None:
                    pm = np.where(carried, np.maximum(pm, cur_max), pm)
            else:
                pm = np.zeros(n, dtype=np.int64)
            if prev_col is not None:
                v = pdf[prev_col].to_numpy(dtype=np.int64)
                prev = np.empty(n, dtype=object)
                prev[1:] = v[:-1]
                prev[0] = cur_prev
                prev[new_seg] = None
                prev_out = pd.array(prev, dtype="Int64")
                cur_prev = int(v[-1])
            else:
                prev_out = pd.array([None] * n, dtype="Int64")
            cur_group, cur_idx, cur_max = groups[-1], int(idx[-1]), int(pm[-1])
            yield pdf.assign(**{_IDX: idx, _PMAX: pm, _PREV: prev_out})

    return run


def ordered_scan(df: DataFrame, group_col: str, order_cols: list[str],
                 value_col: str | None = None, step_col: str | None = None,
                 prev_col: str | None = None) -> DataFrame:
    """Scan ``df`` per ``group_col`` in ``order_cols`` order.

    Adds ``seq`` (1-based position in the group), and when asked ``run_max`` (running
    maximum over the group of ``value_col - position * step_col``, long) and ``prev``
    (``prev_col`` of the previous row of the group, long; NULL for the first row).
    ``value_col``, ``step_col`` and ``prev_col`` must be long columns.
    """
    spark: SparkSession = df.sparkSession
    work_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(parts, group_col, *order_cols)
               .sortWithinPartitions(group_col, *order_cols)
               .withColumn(_PID, F.spark_partition_id()))
    schema = T.StructType(ordered.schema.fields + [
        T.StructField(_IDX, T.LongType()), T.StructField(_PMAX, T.LongType()),
        T.StructField(_PREV, T.LongType())])
    scanned = ordered.mapInPandas(_local_scan(group_col, value_col, step_col, prev_col), schema)
    scanned = scanned.checkpoint(eager=True)

    last_v = (F.col(prev_col) if prev_col else F.lit(None).cast("long")).alias("_last_v")
    step_agg = F.first(step_col) if step_col else F.lit(0).cast("long")
    seg = (scanned.groupBy(_PID, group_col)
           .agg(F.count(F.lit(1)).alias("_cnt"), F.max(_PMAX).alias("_mseg"),
                F.max(F.struct(*order_cols, last_v)).alias("_last"),
                step_agg.alias("_step")))
    # Only groups spanning several partitions need offsets: each partition continues at
    # most one group from the previous one, so these are at most 2 x partitions rows,
    # small enough to broadcast whatever the data size. Other rows keep offset 0.
    spans = (seg.withColumn("_nseg", F.count(F.lit(1)).over(Window.partitionBy(group_col)))
             .where(F.col("_nseg") > 1))
    w = Window.partitionBy(group_col).orderBy(_PID)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("long"))
    spans = (spans.withColumn("_carry", F.max(F.try_subtract(
                 F.col("_mseg"), F.try_multiply(F.col("_off"), F.col("_step")))).over(before))
             .withColumn("_prev_last", F.lag(F.col("_last._last_v"), 1).over(w))
             .select(_PID, group_col, "_off", "_carry", "_prev_last"))
    joined = (scanned.join(F.broadcast(spans), [_PID, group_col], "left")
              .withColumn("_off", F.coalesce(F.col("_off"), F.lit(0).cast("long"))))
    out = joined.withColumn("seq", F.col("_off") + F.col(_IDX) + 1)
    if value_col is not None:
        step = F.col(step_col) if step_col else F.lit(0)
        local = F.try_subtract(F.col(_PMAX), F.try_multiply(F.col("_off"), step))
        out = out.withColumn("run_max", F.when(F.col("_carry").isNull(), local)
                             .otherwise(F.greatest(local, F.col("_carry"))))
    if prev_col is not None:
        out = out.withColumn("prev", F.when(F.col(_IDX) == 0, F.col("_prev_last").cast("long"))
                             .otherwise(F.col(_PREV)))
    return out.drop(_PID, _IDX, _PMAX, _PREV, "_off", "_carry", "_prev_last")
