"""Top-N rows and percentiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    row_number,
    size,
    sort_array,
    unix_date,
    weekday,
    when,
)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tiebreakers: Sequence[str],
    places: int = 1,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `places` rows per group by score, numbered from 1 in `rank`.

    Ties are resolved by `tiebreakers` ascending, nulls last. Spark limits each task to `places`
    rows per group before the shuffle, so no task receives all rows of a large group.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc(score_col), *map(asc_nulls_last, tiebreakers)
    )
    return df.withColumn(rank, row_number().over(rank_window)).filter(
        col(rank) <= places
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute `count`, `mean` and exact nearest-rank percentiles per group.

    Intended for non-null, low-cardinality values, such as whole days. Rows are counted per value
    first, and only that histogram is sorted.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(count("*").alias("_rows"))
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "_so_far": F.sum("_rows").over(window.orderBy(value_col)),
            "_all": F.sum("_rows").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("_so_far") * 100 >= col("_all") * percent, col(value_col))
        )

    return cumulative.groupBy(*group_cols).agg(
        F.sum("_rows").alias("count"),
        (F.sum(col(value_col) * col("_rows")) / F.sum("_rows")).alias("mean"),
        *(percentile(percent).alias(name) for name, percent in percentiles.items()),
    )


def with_weekday_median(
    daily: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    count_col: str,
    weeks: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the group's median `count_col` on the same weekday of the previous `weeks`.

    `daily` must have at most one row per group and day. Missing days count as 0.
    """
    lookback_window = (
        Window.partitionBy(*group_cols, weekday(date_col))
        .orderBy(unix_date(date_col))
        .rangeBetween(-7 * weeks, -7)
    )
    zero_padding = array_repeat(lit(0).cast("bigint"), weeks - size(output_col))
    sorted_counts = concat(zero_padding, sort_array(output_col))
    history = daily.withColumn(
        output_col, collect_list(count_col).over(lookback_window)
    )
    return history.withColumn(
        output_col, (sorted_counts[(weeks - 1) // 2] + sorted_counts[weeks // 2]) / 2
    )
