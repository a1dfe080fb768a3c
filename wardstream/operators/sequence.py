"""Previous row within a key, without sending a whole key to one task.

A plain ``lag(v).over(Window.partitionBy(key).orderBy(t))`` places every row of
a key in one task. When one patient (or the NULL patient) holds a third of all
admissions, that task holds a third of the data. ``previous_value`` gives the
same answer while spreading each key over buckets of its ordering column:

1. ``lag`` inside each (key, bucket), where buckets are ranges of the first
   ordering column, so each bucket is a contiguous run of the key's sequence;
2. one summary row per (key, bucket) holding the bucket's last value,
   aggregated where the bucketed rows already sit, without another shuffle;
3. ``lag`` over the summary, which has at most one row per bucket of a key,
   gives each bucket the last value of the bucket before it;
4. the first row of each bucket takes that value.

The key is turned into a (is-null, value) pair of non-null columns, so NULL keys
form one group and every join is a plain equi-join on the partitioning columns
of the bucketed window, which Spark reuses instead of shuffling the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def previous_value(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    bucket: Column,
) -> DataFrame:
    """Add ``out``: ``value`` of the row before, within ``key``, ordered by ``order``.

    ``order`` columns sort ascending with NULLs first and must make the order
    total within a key. ``bucket`` must be non-decreasing along that order (for
    example the hour of the first ordering column), and must not be NULL. The
    first row of each key gets NULL.
    """
    knull, kval, b, rn, prev_in, blast, bprev = (
        "__knull", "__kval", "__bucket", "__rn", "__prev_in", "__blast", "__bprev",
    )
    rows = df.withColumns(
        {
            knull: F.col(key).isNull(),
            kval: F.coalesce(F.col(key).cast("string"), F.lit("")),
            b: bucket,
        }
    )
    sort = [F.col(c).asc_nulls_first() for c in order]
    in_bucket = Window.partitionBy(knull, kval, b).orderBy(*sort)
    rows = rows.withColumns(
        {prev_in: F.lag(value).over(in_bucket), rn: F.row_number().over(in_bucket)}
    )
    # The rows already sit partitioned by (key, bucket), so the summary needs no shuffle.
    order_struct = F.struct(*[F.col(c) for c in order])
    summary = rows.groupBy(knull, kval, b).agg(F.max_by(F.col(value), order_struct).alias(blast))
    summary = summary.withColumn(
        bprev, F.lag(blast).over(Window.partitionBy(knull, kval).orderBy(b))
    ).select(knull, kval, b, bprev)

    joined = rows.join(summary, [knull, kval, b], "left")
    return joined.withColumn(
        out, F.when(F.col(rn) == 1, F.col(bprev)).otherwise(F.col(prev_in))
    ).drop(knull, kval, b, rn, prev_in, bprev)
