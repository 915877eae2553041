"""Distinguish scrape faults from real churn.

On a normal day, few datasets vanish from a portal or return to it, at rates specific to that
portal. A fault makes any fraction of them vanish, often all, and they return on recovery. New
datasets and moves between portals are never attributed to the scraper.

Per-portal rates and the daily fraction of faulty portals are estimated jointly by
expectation-maximization. This keeps faults from inflating the baseline rates, and gives a small
drop a higher score on a day when many other portals also lose datasets.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
)

from snaptrail.operators.calendar import Calendar, filter_history_since
from snaptrail.operators.presence import transitions
from snaptrail.reports.portals import LISTING_KEYS, compute_size_series
from snaptrail.schema import CUTOFF
from snaptrail.scratch import discard, stash

# The fit has converged when an iteration changes no score by more than this.
TOLERANCE = 0.002
# Prior weight, in dataset-days, for smoothing a portal's rates toward the global rates.
PRIOR_EXPOSURE = 100
# Prior weight, in portals, for smoothing a day's fault rate toward the global rate.
PRIOR_PORTALS = 20

_FAULT_SIGNALS = ("vanished", "returned")
_MAX_ITERATIONS = 1_000


def score_scrape_faults(
    history: DataFrame, since: datetime | None = CUTOFF, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return observed and expected changes and a `fault_score` per portal and observed day.

    The score is the probability that the day's changes come from a fault or from the recovery
    after one. It does not require datasets to reappear first, so it is available on the same day.
    Another iteration of the fit would change no score by more than `tolerance`.
    """
    recent_df = filter_history_since(history, since)
    calendar = Calendar.of(recent_df)
    scores_df = _fit_fault_scores(
        _build_daily_portal_stats(recent_df, calendar), tolerance
    )
    return scores_df.select(
        calendar.day_at(col("day_no")).alias("day"),
        "domain",
        "members",
        "added",
        "removed",
        *_FAULT_SIGNALS,
        *(
            F.round(f"expected_{sign}", 6).alias(f"expected_{sign}")
            for sign in _FAULT_SIGNALS
        ),
        F.round("fault_score", 6).alias("fault_score"),
    )


def _build_daily_portal_stats(recent_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return daily portal sizes with `exposure` (datasets at risk), `vanished` and `returned`."""
    transitions_df = stash(transitions(recent_df, LISTING_KEYS, calendar))
    moves_df = transitions_df.groupBy("id", "day_no").agg(
        expr("min(step) <> max(step) AS is_move")
    )
    signals_df = (
        transitions_df.withColumn(
            "first_no", F.min("day_no").over(Window.partitionBy(*LISTING_KEYS))
        )
        .join(moves_df.filter("is_move"), ["id", "day_no"], "left_anti")
        .groupBy("domain", "day_no")
        .agg(
            expr("count_if(step = -1) AS vanished"),
            expr("count_if(step = 1 AND day_no > first_no) AS returned"),
        )
    )
    return (
        compute_size_series(transitions_df, calendar)
        .join(signals_df, ["domain", "day_no"], "left")
        .fillna(0)
        .withColumn("exposure", expr("members + removed"))
    )


def _fit_fault_scores(daily_df: DataFrame, tolerance: float) -> DataFrame:
    # Initialize each day's score to the fraction of the portal's datasets affected.
    initial_score = expr("ifnull(try_divide(vanished + returned, exposure), 0)")
    daily_df = stash(
        _update_fault_scores(stash(daily_df.withColumn("fault_score", initial_score)))
    )
    for _ in range(_MAX_ITERATIONS):
        updated_df = stash(
            _update_fault_scores(daily_df.withColumn("last_score", col("fault_score")))
        )
        if updated_df.filter(
            expr("abs(fault_score - last_score)") > tolerance
        ).isEmpty():
            return daily_df
        discard(daily_df)
        daily_df = updated_df
    raise ArithmeticError(
        f"The fault scores do not settle within a tolerance of {tolerance}"
    )


def _update_fault_scores(daily_df: DataFrame) -> DataFrame:
    """Run one EM iteration: estimate rates weighted by `1 - fault_score`, then rescore all days."""
    active_df = daily_df.filter("exposure > 0")
    global_rates_df = active_df.selectExpr(f"""struct(
            (sum(fault_score) + 1) / (count(*) + 2) AS fault_share,
            ({_normal_weighted_sum_sql("vanished")} + 1) / ({_normal_weighted_sum_sql("exposure")} + 1) AS vanished,
            ({_normal_weighted_sum_sql("returned")} + 1) / ({_normal_weighted_sum_sql("exposure")} + 1) AS returned
        )""")
    day_totals_df = active_df.groupBy("day_no").agg(
        F.sum("fault_score").alias("faults"), count("*").alias("portals")
    )
    # Leave-one-out prior: estimate the fault probability from the other portals on the same day.
    fault_prior_sql = f"""(faults - fault_score + {PRIOR_PORTALS} * overall.fault_share)
                      / (portals - 1 + {PRIOR_PORTALS})"""
    log_odds = expr("ln(fault_share / (1 - fault_share))") + greatest(
        *map(_log_likelihood_ratio, _FAULT_SIGNALS)
    )
    return (
        # `day_totals_df` has one row per observed day, so it is small enough to broadcast.
        daily_df.join(broadcast(day_totals_df), "day_no", "left")
        .withColumn("overall", global_rates_df.scalar())
        .withColumn("fault_share", expr(fault_prior_sql))
        .withColumns(
            {f"expected_{sign}": _expected_count(sign) for sign in _FAULT_SIGNALS}
        )
        .withColumn("fault_score", coalesce(1 / (1 + exp(-log_odds)), lit(0.0)))
        .drop("faults", "portals", "overall", "fault_share")
    )


def _normal_weighted_sum_sql(column: str) -> str:
    return f"sum((1 - fault_score) * {column})"


def _expected_count(sign: str) -> Column:
    """Return the expected count on a normal day. Each window has one row per observed day."""
    count_sql = f"{_normal_weighted_sum_sql(sign)} OVER (PARTITION BY domain) + {PRIOR_EXPOSURE} * overall.{sign}"
    exposure_sql = f"{_normal_weighted_sum_sql('exposure')} OVER (PARTITION BY domain) + {PRIOR_EXPOSURE}"
    return expr(f"exposure * ({count_sql}) / ({exposure_sql})")


def _log_likelihood_ratio(sign: str) -> Column:
    """Return the log-likelihood ratio of a fault versus normal churn, or null if the count is 0.

    A fault is equally likely to produce either signal, and to affect the whole portal or a
    uniformly distributed fraction of it. Normal churn is overdispersed relative to a Poisson
    distribution, so it is modeled as a negative binomial with shape 2.
    """
    fault_loglik = f"ln((1 / exposure + int({sign} = exposure)) / 4)"
    mean = f"expected_{sign}"
    normal_loglik = (
        f"ln({sign} + 1) - {sign} * ln(1 + 2 / {mean}) - 2 * ln(1 + {mean} / 2)"
    )
    return expr(f"CASE WHEN {sign} > 0 THEN {fault_loglik} - ({normal_loglik}) END")
