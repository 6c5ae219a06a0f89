"""Exact distinct counts over overlapping groups, without shuffling a row once for each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from skyledger.operators.skew import repartition_by_keys


def distinct_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    member: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Count `rows` and distinct non-null `members` for every grouping set of `dimensions`.

    `total_level` is a bitmask of the rolled-up dimensions, like SQL's GROUPING_ID.

    CUBE with COUNT(DISTINCT) shuffles each row once per grouping set. Here rows are pre-aggregated
    by member and dimensions, then repartitioned by member, so each member's subtotals are computed
    within one partition. Dimensions must have low cardinality, as they bound the rows per member.

    Set `num_partitions` for large inputs. Spark would otherwise size the subtotal partitions by
    the small shuffle size, ignoring that every row is then exploded once per grouping set.
    """
    grouping_id = col("total_level")
    masked_dimensions = {
        name: when(bit_get(grouping_id, lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return (
        repartition_by_keys(
            df.groupBy(member, *dimensions).count(), [member], num_partitions
        )
        .withColumn("total_level", explode(lit(list(range(2 ** len(dimensions))))))
        .withColumns(masked_dimensions)
        .groupBy(member, "total_level", *dimensions)
        .agg(F.sum("count").alias("count"))
        .groupBy("total_level", *dimensions)
        .agg(F.sum("count").alias("rows"), count(member).alias("members"))
    )


def rolling_distinct(
    df: DataFrame, group: str, day: str, member: str, days: int
) -> DataFrame:
    """Count distinct members `on_day` and over the `trailing` days for each group and day in `df`.

    A visit counts from its day until it leaves the window or the member visits again. The
    distinct count is then a running sum, so visits need not be exploded to every day they cover.
    Both windows hold at most one row per calendar day. `day` and `member` must not be null.
    """
    next_visit = lead(day).over(Window.partitionBy(member, group).orderBy(day))
    deltas = array(
        struct(day, lit(1).alias("_step")),
        struct(col("_until").alias(day), lit(-1).alias("_step")),
    )
    return (
        df.select(member, group, day)
        .distinct()
        .withColumn("_until", least(next_visit, date_add(day, days)))
        .select(group, inline(deltas))
        .groupBy(group, day)
        .agg(
            count_if(col("_step") == 1).alias("on_day"),
            F.sum("_step").alias("trailing"),
        )
        .withColumn(
            "trailing", F.sum("trailing").over(Window.partitionBy(group).orderBy(day))
        )
        .filter(col("on_day") > 0)
    )
