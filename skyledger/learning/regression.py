"""Per-carrier linear regression of arrival delay on departure delay and taxi-out time."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import named_columns
from skyledger.functions.measures import to_hundredths

# Sums are named after their variables: "d" is sum(delay) and "dt" is sum(delay * taxi time).
_VARIABLES = {"d": "dep_delay_min", "t": "taxi_out_min", "a": "arr_delay_min"}
_FIT_SCHEMA = (
    "intercept double, dep_delay_slope double, taxi_out_slope double, rmse double"
)


def fit_arrival_delay_models(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Return OLS coefficients and RMSE per carrier, or nulls if there is no unique solution.

    Exact sums of products are aggregated in one pass. The normal equations are then solved with
    Python integers, as the values would overflow Spark decimals, so singular systems are detected
    without a numerical tolerance.
    """

    @F.udf(_FIT_SCHEMA, useArrow=True)
    def solve_ols(n, sums):
        """Centre the sums of products, and apply Cramer's rule to the normal equations."""
        totals = {name: int(value) for name, value in sums.asDict().items()}
        dd, dt, tt, da, ta, aa = (
            n * totals[x + y] - totals[x] * totals[y]
            for x, y in ("dd", "dt", "tt", "da", "ta", "aa")
        )
        determinant = dd * tt - dt * dt
        if determinant == 0:
            return None, None, None, None
        delay_numerator = tt * da - dt * ta
        taxi_numerator = dd * ta - dt * da
        intercept_numerator = (
            totals["a"] * determinant
            - delay_numerator * totals["d"]
            - taxi_numerator * totals["t"]
        )
        mse_numerator = aa * determinant - delay_numerator * da - taxi_numerator * ta
        return (
            intercept_numerator / (100 * n * determinant),
            delay_numerator / determinant,
            taxi_numerator / determinant,
            (mse_numerator / (n * n * determinant)) ** 0.5 / 100,
        )

    sum_exprs = [f"sum({name}) AS {name}" for name in _VARIABLES] + [
        f"sum({x} * {y}) AS {x}{y}"
        for x, y in combinations_with_replacement(_VARIABLES, 2)
    ]
    fixed_point_exprs = {
        name: f"cast({to_hundredths(column)} AS decimal(13,0))"
        for name, column in _VARIABLES.items()
    }
    return (
        flights.where("NOT cancelled")
        .select("carrier_code", *named_columns(**fixed_point_exprs))
        .dropna()
        .groupBy("carrier_code")
        .agg(*named_columns(flights="count(*)", sums=f"struct({', '.join(sum_exprs)})"))
        .where(f"flights >= {min_flights}")
        .withColumn("fit", solve_ols("flights", "sums"))
        .select("carrier_code", "flights", "fit.*")
    )
