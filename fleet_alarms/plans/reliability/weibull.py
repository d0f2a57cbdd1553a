"""Maximum-likelihood Weibull fits of alarm recurrence times.

For a given shape `k` the optimal scale has a closed form, which leaves one equation per alarm:

    sum(t^k * ln t) / sum(t^k) - 1 / k = mean of ln t over the uncensored observations

The left side increases with `k`, so Newton's method finds the unique root. Each iteration is one
aggregation over all recurrence times, for all alarms at once, and collects three sums per alarm.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.model import ALARMS, DEFAULT_RULES, HOUR_MS, TrackingRules
from fleet_alarms.plans.reliability.recurrence import compute_recurrence_times
from fleet_alarms.sources.tables import read_telemetry, create_local_df
from fleet_alarms.sources.workspace import materialize

MIN_DISTINCT_RECURRENCES = 10

# Newton's method converges quadratically, so after a step this small the next would be lost to rounding.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200


@dataclass
class _WeibullSolver:
    """Solver state for one alarm. Times are normalized by their maximum so that their powers cannot overflow."""

    longest_log: float
    mean_return_log: float
    shape: float
    too_small: float = 0.0
    too_large: float = math.inf
    scale_hours: float | None = None

    def improve(self, sums: Row, n_recurrences: int) -> None:
        """Take one Newton step from the sums of `t^k * (ln t)^i` for i = 0, 1, 2, falling back to bisection."""
        mean_log = sums.first / sums.zeroth
        residual = mean_log - 1 / self.shape - (self.mean_return_log - self.longest_log)
        step = -residual / (sums.second / sums.zeroth - mean_log**2 + self.shape**-2)
        if residual < 0:
            self.too_small = self.shape
        else:
            self.too_large = self.shape
        self.shape += step
        if abs(step) <= _CONVERGENCE_TOLERANCE * self.shape:
            log_mean_power = math.log(sums.zeroth / n_recurrences) + step * mean_log
            self.scale_hours = math.exp(self.longest_log + log_mean_power / self.shape)
        elif not self.too_small < self.shape < self.too_large:
            self.shape = (self.too_small + self.too_large) / 2


def fit_weibull(recurrence_times: DataFrame) -> DataFrame:
    """Fit a right-censored Weibull distribution for each alarm with enough distinct uncensored recurrence times."""
    log_times = materialize(
        recurrence_times.groupBy(
            "alarm_no", "returned", F.ln(F.col("wait_ms") / HOUR_MS).alias("log_hours")
        ).count()
    )
    uncensored_count = F.when(F.col("returned"), F.col("count")).otherwise(0)
    summaries = log_times.groupBy("alarm_no").agg(
        F.sum(uncensored_count).alias("n_returns"),
        F.sum(F.col("count") - uncensored_count).alias("n_censored"),
        F.count_if("returned").alias("n_distinct"),
        F.sum(uncensored_count * F.col("log_hours")).alias("return_logs"),
        F.max("log_hours").alias("longest_log"),
        F.stddev("log_hours").alias("spread"),
    )
    alarm_stats = {row.alarm_no: row for row in summaries.collect()}
    solvers = {
        alarm_no: _WeibullSolver(
            stats.longest_log,
            stats.return_logs / stats.n_returns,
            shape=1 / stats.spread,
        )
        for alarm_no, stats in alarm_stats.items()
        if stats.n_distinct >= MIN_DISTINCT_RECURRENCES
    }
    for _ in range(_MAX_ITERATIONS):
        if not (
            pending := {
                alarm_no: solver
                for alarm_no, solver in solvers.items()
                if solver.scale_hours is None
            }
        ):
            break
        for sums in _compute_power_sums(log_times, pending):
            solvers[sums.alarm_no].improve(sums, alarm_stats[sums.alarm_no].n_returns)
    else:
        raise ArithmeticError(
            f"the fit did not converge for {[ALARMS[alarm_no] for alarm_no in pending]}"
        )

    params = {
        alarm_no: (solver.shape, solver.scale_hours)
        for alarm_no, solver in solvers.items()
    }
    return create_local_df(
        recurrence_times.sparkSession,
        [
            (
                ALARMS[alarm_no],
                stats.n_returns,
                stats.n_censored,
                *params.get(alarm_no, (None, None)),
            )
            for alarm_no, stats in alarm_stats.items()
        ],
        "event_name STRING, n_returns BIGINT, n_censored BIGINT, shape DOUBLE, scale_hours DOUBLE",
    )


def _compute_power_sums(
    log_times: DataFrame, solvers: dict[int, _WeibullSolver]
) -> list[Row]:
    entries = ", ".join(
        f"{alarm_no}, ({solver.shape}D AS shape, {solver.longest_log}D AS longest)"
        for alarm_no, solver in solvers.items()
    )
    params = F.expr(f"map({entries})[alarm_no]")
    log_t = F.col("log_hours") - params["longest"]
    weight = F.col("count") * F.exp(params["shape"] * log_t)
    return (
        log_times.filter(params.isNotNull())
        .groupBy("alarm_no")
        .agg(
            F.sum(weight).alias("zeroth"),
            F.sum(weight * log_t).alias("first"),
            F.sum(weight * log_t * log_t).alias("second"),
        )
        .collect()
    )


def recurrence_weibull_fit(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Fit a reliability curve per alarm. A shape below 1 means that the recurrence hazard decreases over time."""
    return fit_weibull(compute_recurrence_times(read_telemetry(spark, data_dir), rules))
