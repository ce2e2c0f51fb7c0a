"""A backward as-of join that matches each row to the most recently started period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.parsing import evaluate_once
from touchline.operators.lookups import lookup
from touchline.operators.ranking import first_per_group

MAX_INLINE_PERIODS = 64


def asof_join(
    df: DataFrame,
    periods: DataFrame,
    time_col: str,
    start_col: str,
    tie_break: str,
    max_inline_periods: int = MAX_INLINE_PERIODS,
) -> DataFrame:
    """Join each row to the period with the latest `start_col` at or before its `time_col`.

    If periods share a start, the one with the greatest `tie_break` is used. Every row of `df` is
    returned exactly once, with null period columns if its time is null or before every start.
    The period columns must have atomic types.

    Up to `max_inline_periods` periods are inlined as a CASE expression, avoiding a join or shuffle.
    Above that, period starts and row times are merged using a window partitioned by day.
    """
    valid_periods = periods.filter(F.col(start_col).isNotNull())
    latest_periods = valid_periods.orderBy(F.desc(start_col), F.desc(tie_break)).limit(
        max_inline_periods + 1
    )
    # Collect as strings to avoid time zone conversion on the round trip through Python.
    period_rows = latest_periods.select(
        *[F.col(name).cast("string") for name in periods.columns]
    ).collect()
    if len(period_rows) <= max_inline_periods:
        return _asof_join_inline(df, period_rows, periods.schema, time_col, start_col)
    return _asof_join_by_day(
        df,
        first_per_group(valid_periods, [start_col], [F.desc(tie_break)]),
        time_col,
        start_col,
    )


def _asof_join_inline(
    df: DataFrame,
    periods_desc: list[Row],
    schema: StructType,
    time_col: str,
    start_col: str,
) -> DataFrame:
    start_type = schema[start_col].dataType
    conditions = [
        F.col(time_col) >= F.lit(period[start_col]).cast(start_type)
        for period in periods_desc
    ]
    columns = {}
    for field in schema:
        case_expr = F.when(F.col(time_col).isNull(), F.lit(None).cast(field.dataType))
        for has_started, period in zip(conditions, periods_desc):
            case_expr = case_expr.when(
                has_started, F.lit(period[field.name]).cast(field.dataType)
            )
        columns[field.name] = case_expr
    return df.withColumn(time_col, evaluate_once(F.col(time_col))).withColumns(columns)


def _asof_join_by_day(
    df: DataFrame, periods: DataFrame, time_col: str, start_col: str
) -> DataFrame:
    """Match each distinct time to the latest start that day, or forward-fill from earlier days."""
    timeline = (
        df.select(time_col)
        .unionByName(
            periods.select(F.col(start_col).alias(time_col), start_col),
            allowMissingColumns=True,
        )
        .groupBy(time_col)
        .agg(F.max(start_col).alias(start_col))
        .withColumn("_day", F.col(time_col).cast("date"))
    )
    # This unpartitioned window only processes one row per calendar day.
    prior_days_window = Window.orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_day_starts = (
        timeline.groupBy("_day")
        .agg(F.max(start_col).alias(start_col))
        .select("_day", F.max(start_col).over(prior_days_window).alias("_carried"))
    )
    same_day_start = F.max(start_col).over(Window.partitionBy("_day").orderBy(time_col))
    start_by_time = lookup(
        timeline.withColumn(start_col, same_day_start), prior_day_starts, ["_day"]
    ).select(time_col, F.coalesce(start_col, "_carried").alias(start_col))
    joined = lookup(df, lookup(start_by_time, periods, [start_col]), [time_col])
    return joined.select(*df.columns, *periods.columns)
