"""As-of joins and interval operations, implemented as timeline scans instead of self-joins.

Cost scales with the number of rows rather than the number of row pairs in a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from skyledger.functions.basic import holds
from skyledger.operators.skew import Transform
from skyledger.operators.timeline import (
    SlicedTimeline,
    Timeline,
    max_before,
    min_after,
    lead_value,
    lag_value,
    running_sum,
)


def _union_probes_and_candidates(
    timeline: Timeline,
    probes: DataFrame,
    candidates: DataFrame,
    payload_cols: Sequence[str] = (),
) -> DataFrame:
    """Union both inputs. Probes have a null `_offer`, so they sort first at equal times."""
    candidates_df = timeline.fold(
        candidates.select(*timeline.keys, timeline.at, *payload_cols)
    )
    candidates_df = candidates_df.withColumn(
        "_offer", struct(timeline.at, *payload_cols)
    ).drop("count", *payload_cols)
    return probes.unionByName(candidates_df, allowMissingColumns=True)


def match_next(
    timeline: Timeline,
    probes: DataFrame,
    candidates: DataFrame,
    within: int,
    differing: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """As-of join each probe to the first candidate with the same key, 0 to `within` later.

    Adds `match`, a struct of the candidate's time and its `differing` and `carry` columns, or null
    if there is no match. Candidates with the same `differing` value as the probe are skipped; that
    column must be non-null. Ties resolve to the smallest struct.
    """
    payload_cols = [differing, *carry] if differing else carry
    candidate, match = col("_offer"), col("match")
    df = _union_probes_and_candidates(timeline, probes, candidates, payload_cols)
    df = timeline.scan(df, ["_offer"], match=min_after(candidate))
    if differing:
        # If the first candidate is excluded, fall back to the next one with a different value.
        value_change = when(candidate[differing] != match[differing], match)
        df = timeline.scan(df, ["_offer"], _change=min_after(value_change))
        match = when(match[differing] != col(differing), match).otherwise(
            col("_change")
        )
    within_tolerance = match[timeline.at] - col(timeline.at) <= within
    return df.filter(candidate.isNull()).select(
        *probes.columns, when(within_tolerance, match).alias("match")
    )


def match_previous(
    timeline: Timeline, probes: DataFrame, candidates: DataFrame, within: int
) -> DataFrame:
    """Add `match` to each probe: its key's latest strictly earlier candidate, up to `within` back."""
    df = _union_probes_and_candidates(timeline, probes, candidates)
    df = timeline.scan(df, ["_offer"], match=max_before("_offer"))
    within_tolerance = col(timeline.at) - col("match")[timeline.at] <= within
    return df.filter(col("_offer").isNull()).select(
        *probes.columns, when(within_tolerance, col("match")).alias("match")
    )


def build_validity_periods(
    timeline: Timeline, df: DataFrame, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into periods, using null-safe equality.

    Rows with the same time are deduplicated to the minimum value. Each period has its start time,
    a 1-based `period_no`, and `successor`: the time and value of the next period, or null.
    Rows with a null time are ignored.
    """
    time_col = timeline.at
    tie_breakers = ["_is_null", value_col]
    events = timeline.fold(df.select(*timeline.keys, time_col, value_col))
    # Sort nulls last, so the first row at each time has the value to keep.
    events = events.withColumn("_is_null", col(value_col).isNull())
    events = timeline.scan(events, tie_breakers, _earlier=lag_value(time_col))
    events = events.filter(~col("_earlier").eqNullSafe(col(time_col)))

    event = struct(time_col, value_col)
    previous = col("_previous")
    period_starts = timeline.scan(
        events, tie_breakers, _previous=lag_value(event)
    ).filter(previous.isNull() | ~previous[value_col].eqNullSafe(col(value_col)))
    aggregates = {"period_no": running_sum(lit(1)), "successor": lead_value(event)}
    return timeline.scan(period_starts, tie_breakers, **aggregates).select(
        *timeline.keys, time_col, value_col, *aggregates
    )


def merge_spans(
    timeline: Timeline, spans: DataFrame, end: str, weight: str, gap: int
) -> DataFrame:
    """Merge each key's spans that are at most `gap` apart, summing their `weight`.

    A span is the interval from the timeline's time column to `end`. Spans must be unique per key.
    """
    start = timeline.at
    with_max_end = timeline.scan(spans, [end], _reached=max_before(end))
    is_group_start = ~holds(col(start) - col("_reached") <= gap)
    with_group_id = timeline.scan(
        with_max_end, [end], _run=running_sum(is_group_start.cast("int"))
    )
    merged = with_group_id.groupBy(*timeline.keys, "_run").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.sum(weight).alias(weight)
    )
    return merged.drop("_run")


def count_overlaps(
    timeline: Timeline, spans: DataFrame, id_cols: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return `id_cols` and `overlaps` per span: how many other spans of its key it overlaps.

    The count is the spans started before its end, minus those ended by its start, minus itself.
    Spans must have positive length, and those that only share an endpoint do not overlap.
    """
    endpoints = array(
        struct(col(start).alias(timeline.at), lit(1).alias("_opens")),
        struct(col(end).alias(timeline.at), lit(0).alias("_opens")),
    )
    start_flag = col("_opens")
    running_counts = timeline.scan(
        spans.select(*id_cols, inline(endpoints)),
        ["_opens"],
        _begun=running_sum(start_flag),
        _ended=running_sum(1 - start_flag),
    )
    signed_count = when(start_flag == 1, -col("_ended")).otherwise(col("_begun"))
    return running_counts.groupBy(*id_cols).agg(
        (F.sum(signed_count) - 1).alias("overlaps")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, store: Transform
) -> DataFrame:
    """Add consecutive global row numbers starting at 1, sorted by `order_by` with nulls last.

    The sort key must be unique. The whole table is one hot key, so it is numbered in slices.
    """
    sort_keys = [struct(col(column).isNull(), column) for column in order_by]
    keyed_df = df.withColumns({"_all": lit(0), "_place": struct(*sort_keys)})
    timeline = SlicedTimeline(["_all"], "_place", store)
    return timeline.scan(keyed_df, **{output_col: running_sum(lit(1))}).select(
        *df.columns, output_col
    )
