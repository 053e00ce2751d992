"""Estimate the separate effects of carrier, origin and departure hour on the on-time rate.

Raw rates are confounded: a carrier that flies evenings from congested hubs looks worse than it
is. A ridge regression estimates an additive effect for each level of each factor.
"""

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    explode,
    inline,
    lit,
    split,
    struct,
)

from legwork.errors import LegworkError
from legwork.functions.figures import is_on_time
from legwork.operators.joins import join_lookup
from legwork.workspace import materialize

FACTORS = {"carrier": "Reporting_Airline", "origin": "Origin", "hour": "DepHour"}

MAX_ITERATIONS = 1000


def adjusted_on_time_rates(
    flights: DataFrame, penalty: float = 100.0, tolerance: float = 1e-5
) -> DataFrame:
    """Return each factor level's raw on-time rate and adjusted rate (overall rate plus effect).

    The effects minimise the sum of squared errors plus ``penalty`` times the squared effects,
    which shrinks levels with few flights toward the mean. Each is within ``tolerance`` percentage
    points of the exact solution.
    """
    if penalty <= 0:
        raise ValueError(f"penalty must be positive, not {penalty}")
    keys = [concat_ws(":", lit(factor), col(name)) for factor, name in FACTORS.items()]
    group_totals = materialize(
        flights.groupBy(*FACTORS.values()).agg(
            F.count("*").alias("flights"),
            (count_if(is_on_time()) * 100.0).alias("points"),
        )
    )
    count = col("flights")
    target_sum = col("points")
    overall_rate = group_totals.agg(F.sum(target_sum) / F.sum(count)).first()[0] or 0.0
    levels = group_totals.withColumn("key", explode(array(*keys))).groupBy("key")
    levels = levels.agg(
        F.sum(count).alias("flights"), F.sum(target_sum).alias("points")
    )
    pairs = (struct(a.alias("key"), b.alias("other")) for a, b in permutations(keys, 2))
    pair_counts = group_totals.select(count, inline(array(*pairs))).groupBy(
        "key", "other"
    )
    pair_counts = materialize(pair_counts.agg(F.sum(count).alias("shared")))

    equations = {
        "diagonal": count + float(penalty),
        "residual": target_sum - overall_rate * count,
    }
    # The matrix has no eigenvalue below the penalty, so the residual bounds the error.
    solution = _solve_conjugate_gradient(
        levels.withColumns(equations), pair_counts, tolerance * penalty
    )
    factor_and_level = split("key", ":", 2)
    return solution.select(
        factor_and_level[0].alias("factor"),
        factor_and_level[1].alias("level"),
        count,
        (target_sum / count).alias("raw_on_time_pct"),
        (overall_rate + col("effect")).alias("adjusted_on_time_pct"),
    )


def _solve_conjugate_gradient(
    levels: DataFrame, off_diagonal: DataFrame, max_residual: float
) -> DataFrame:
    """Solve the normal equations and add the solution to ``levels`` as ``effect``.

    Uses the Chronopoulos and Gear (1989) conjugate gradient variant with a Jacobi preconditioner,
    so each iteration is one join and one aggregation, and the driver collects only three sums.
    """
    residual = col("residual")
    matvec = col("image")
    preconditioned = residual / col("diagonal")
    state = levels.withColumns(
        dict.fromkeys(("effect", "direction", "change"), lit(0.0))
    )
    prev_gamma = alpha = float("inf")
    for _ in range(MAX_ITERATIONS):
        joined = join_lookup(
            off_diagonal,
            state.select("key", preconditioned).toDF("other", "value"),
            ["other"],
        )
        products = joined.select("key", (col("shared") * col("value")).alias("image"))
        terms = state.withColumn("image", residual).unionByName(
            products, allowMissingColumns=True
        )
        agg_exprs = (F.sum(name).alias(name) for name in terms.drop("key").columns)
        state = materialize(terms.groupBy("key").agg(*agg_exprs))
        dot_products = (
            F.sum(residual * residual),
            F.sum(residual * preconditioned),
            F.sum(matvec * preconditioned),
        )
        residual_norm_sq, gamma, delta = state.agg(*dot_products).first()
        if (residual_norm_sq or 0.0) <= max_residual**2:
            return state
        beta, prev_gamma = gamma / prev_gamma, gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        direction = preconditioned + beta * col("direction")
        direction_matvec = matvec + beta * col("change")
        state = state.withColumns(
            {
                "direction": direction,
                "change": direction_matvec,
                "effect": col("effect") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        )
    raise LegworkError(f"the effects did not converge in {MAX_ITERATIONS} steps")
