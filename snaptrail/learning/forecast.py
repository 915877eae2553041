"""Portal growth forecasting."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_add, datediff, expr, lit

from snaptrail.operators.calendar import Calendar, filter_history_since
from snaptrail.operators.presence import compute_day_over_day_counts
from snaptrail.schema import CUTOFF


def forecast_portal_sizes(
    history_df: DataFrame, days_ahead: int = 30, since: datetime | None = CUTOFF
) -> DataFrame:
    """Fit a least-squares line to each portal's daily size and extrapolate `days_ahead` days.

    Days on which a portal is absent are excluded, so outages do not bias its trend downward.
    """
    valid_df = filter_history_since(history_df, since).filter(
        "id IS NOT NULL AND domain IS NOT NULL"
    )
    calendar = Calendar.of(valid_df)
    forecast_day = date_add(calendar.day_at(lit(calendar.last_no)), days_ahead)
    # Measure days relative to the forecast day, so the regression intercept is the forecast.
    day_offset = datediff(calendar.day_at(col("day_no")), forecast_day)
    return (
        compute_day_over_day_counts(valid_df, ["domain", "id"], calendar)
        .filter("after > 0")
        .groupBy("domain", day_offset.alias("offset"))
        .count()
        .groupBy("domain")
        .agg(
            count("*").alias("point_count"),
            expr("round(regr_slope(count, offset), 6) AS slope_per_day"),
            forecast_day.alias("forecast_day"),
            expr(
                "round(greatest(regr_intercept(count, offset), 0), 6) AS forecast_size"
            ),
        )
        .filter("point_count >= 2")
    )
