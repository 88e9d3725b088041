"""Running aggregates over groups too large for a single window partition.

The caller supplies a block expression, which must be non-decreasing in the sort order. One window runs
within each block and another over the per-block aggregates, so no task processes all rows of a group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_id: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group (0 for the first row)."""
    total = F.zeroifnull("_in_block") + F.zeroifnull("_earlier_blocks")
    return _with_running_aggregate(
        df, keys, order_col, block_id, value, F.sum, {output_col: total}
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_id: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value`` over the preceding rows in each group (null for the first row)."""
    return _with_running_aggregate(
        df,
        keys,
        order_col,
        block_id,
        value,
        F.max,
        {output_col: F.greatest("_in_block", "_earlier_blocks")},
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_id: Column,
    value: Column,
    agg_func: Callable[[Column], Column],
    output_cols: dict[str, Column],
) -> DataFrame:
    # A struct of group and block is a single null-safe key, so the join and the window share one shuffle.
    keyed_rows = df.withColumn(
        "_block", F.struct(F.struct(*keys).alias("group"), block_id.alias("number"))
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy("_block.group")
        .orderBy("_block.number")
        .rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy("_block").orderBy(order_col).rowsBetween(*preceding_frame)
    )
    prefix_aggregates = (
        keyed_rows.groupBy("_block")
        .agg(agg_func(value).alias("total"))
        .select(
            "_block",
            agg_func(F.col("total")).over(preceding_blocks).alias("_earlier_blocks"),
        )
        .filter(F.col("_earlier_blocks").isNotNull())
    )
    return (
        keyed_rows.join(prefix_aggregates, "_block", "left")
        .withColumn("_in_block", agg_func(value).over(preceding_rows))
        .withColumns(output_cols)
        .drop("_block", "_in_block", "_earlier_blocks")
    )
