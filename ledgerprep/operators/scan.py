"""Skew-safe running scans over ordered groups.

Window functions partitioned by a key put every row of that key into one task. When one
key holds a large share of all rows (a headquarters account hit by most requests), that
task becomes the whole job. The scan here splits each key's rows into blocks of the
ordering column, runs the window inside each (key, block) and adds a carry-in computed from
one summary row per earlier block. Every window partition is bounded by the block size,
whatever the skew, and the carry-in window sees only one row per block.

Blocks come from :func:`range_blocks` (equal-count ranges of a global ordering) or
:func:`fixed_blocks` (fixed-width ranges of an ordering that restarts per key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of fixed blocks for orderings that restart per key.
ROWS_PER_BLOCK = 1_000_000


def range_blocks(df: DataFrame, order: str, n_blocks: int | None = None, output: str = "_block") -> DataFrame:
    """Add ``output``: the number of ``df``'s block in ``order``, with blocks of about equal
    row counts however the ordering values are spread.

    Spark's range partitioning samples the ordering column and cuts it into ``n_blocks``
    ranges of similar size (default: the session's shuffle partitions); a row's block is the
    range it falls in, so a dense burst of one key's rows still spreads over many blocks.
    Sampling may cut slightly differently each time the plan runs, so materialise the result
    before reading it more than once.
    """
    n = n_blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, order).withColumn(output, F.spark_partition_id().cast("long"))


def running_last(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    output: str,
    block: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``output``: the last non-NULL ``value`` of the same key, in ``order``, among rows
    before the current one (``inclusive``: up to and including it).

    ``block`` names a column that splits each key's order range into consecutive blocks
    (see :func:`range_blocks`). ``order`` must be unique within a key.
    """
    frame_end = 0 if inclusive else -1
    local_w = Window.partitionBy(*keys, block).orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = df.withColumn("_local_last", F.last(value, ignorenulls=True).over(local_w))

    tagged = F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    summary = df.groupBy(*keys, block).agg(F.max(tagged).getField("v").alias("_block_last"))
    carry_w = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, block, F.last("_block_last", ignorenulls=True).over(carry_w).alias("_carry"))

    return (
        local.join(carry, [*keys, block], "left")
        .withColumn(output, F.coalesce(F.col("_local_last"), F.col("_carry")))
        .drop("_local_last", "_carry")
    )


def fixed_blocks(order: str, width: int = ROWS_PER_BLOCK) -> Column:
    """Block number for an ordering that restarts per key (such as a line number): fixed
    ranges of ``width`` values, so one key's block never exceeds ``width`` rows."""
    return F.floor(F.col(order) / F.lit(width)).cast("long")


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    flag: str,
    output: str,
    block: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``output``: how many rows of the same key before the current one (``inclusive``:
    up to and including it), in ``order``, have ``flag`` true.

    Same two-level shape as :func:`running_last`: a window inside each (key, block) plus the
    total of all earlier blocks of the key.
    """
    frame_end = 0 if inclusive else -1
    counted = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))
    local_w = Window.partitionBy(*keys, block).orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = df.withColumn("_local_n", F.coalesce(F.sum(counted).over(local_w), F.lit(0)))

    summary = df.groupBy(*keys, block).agg(F.sum(counted).alias("_block_n"))
    carry_w = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, block, F.coalesce(F.sum("_block_n").over(carry_w), F.lit(0)).alias("_carry_n"))

    return (
        local.join(carry, [*keys, block], "left")
        .withColumn(output, (F.col("_local_n") + F.col("_carry_n")).cast("long"))
        .drop("_local_n", "_carry_n")
    )
