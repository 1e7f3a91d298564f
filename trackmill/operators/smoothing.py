"""A centered moving average over an entire table, computed in independent blocks."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmill.operators.ranking import SortOrder, sort_and_number

BLOCK_ROWS = 20_000
BLOCKS_PER_TASK = 500


def moving_mean(df: DataFrame, order: SortOrder, value: str, frame: int) -> DataFrame:
    """Add `place` (the row number) and `smoothed` (the mean of `value` over a centered window of `frame` rows).

    An even-sized window has one more preceding row than following rows. Both ends of the sequence use
    symmetric padding (reflection including the edge row), repeated as needed. `value` must not be null.

    Rows are split into blocks, and rows near a boundary are replicated to the adjacent block so that
    blocks are independent. Each window sum is the difference of two running sums, regardless of window size.
    """
    preceding = frame // 2
    following = (frame - 1) // 2
    row_count = max(df.count(), 1)
    block_count = math.ceil(row_count / BLOCK_ROWS)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    numbered_df = sort_and_number(
        df,
        order,
        tasks=max(min(block_count, parallelism), block_count // BLOCKS_PER_TASK),
    )

    # With symmetric padding, each row and its reflection at 1 - place repeat every 2 * row_count positions.
    period = 2 * row_count
    max_shift = (frame // period + 1) * period
    positions = f"""
        IF(place > {preceding} AND place <= {row_count - following}, array(place), filter(
            flatten(transform(
                sequence(-{max_shift}L, {max_shift}L, {period}L), shift -> array(place + shift, 1 - place + shift)
            )),
            position -> position BETWEEN {1 - preceding} AND {row_count + following}
        ))
    """

    def get_block_index(position: str) -> str:
        return f"(least(greatest({position}, 1), {row_count}) - 1) DIV {BLOCK_ROWS}"

    blocks = f"sequence({get_block_index(f'_position - {following}')}, {get_block_index(f'_position + {preceding}')})"
    block_window = Window.partitionBy("_block").orderBy("_position")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sum_through_end = F.lead("_running", following).over(block_window)
    sum_before_start = F.coalesce(
        F.lag("_running", preceding + 1).over(block_window), F.lit(0)
    )
    return (
        numbered_df.selectExpr("*", f"explode({positions}) AS _position")
        .selectExpr("*", f"explode({blocks}) AS _block")
        .withColumn("_running", F.sum(value).over(cumulative_window))
        .withColumn("smoothed", (sum_through_end - sum_before_start) / frame)
        .filter(f"_position = place AND _block = {get_block_index('place')}")
        .drop("_position", "_block", "_running")
    )
