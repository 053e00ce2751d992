"""Rankings and profiles derived from the carrier report.

Inputs are the report's two-decimal metrics, so results are consistent with the published table.
Sums and differences are rounded back to two decimals first, so floating-point error cannot
affect tie-breaking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from legwork.functions.figures import bucketize, rounded_mean
from legwork.functions.parsing import non_empty
from legwork.operators.ordering import rank_rows
from legwork.operators.reports import CAUSE_MEANS
from legwork.workspace import materialize

# Minimum on-time percentages for the fair and good bands.
ON_TIME_THRESHOLDS = (80, 85)

# Maps each delay cause column in the report to its label in the cause matrix.
MATRIX_LABELS = {
    "avg_carrier_delay": "Carrier",
    "avg_late_aircraft_delay": "Late Aircraft",
    "avg_nas_delay": "NAS",
    "avg_weather_delay": "Weather",
    "avg_security_delay": "Security",
}

RANKING_MODES = ("top", "bottom", "all")


def attach_carrier_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``airline_name`` from a table of ``code`` and ``name``, falling back to the code."""
    lookup = names.select(
        col("code").alias("airline"), col("name").alias("airline_name")
    )
    display_name = coalesce(non_empty(col("airline_name")), "airline")
    return df.join(lookup, "airline", "left").withColumn("airline_name", display_name)


def rank_carriers(carriers: DataFrame, mode: str = "top", k: int = 10) -> DataFrame:
    """Rank by on-time rate: the ``top`` k, the ``bottom`` k with the worst first, or ``all``."""
    if mode not in RANKING_MODES:
        raise ValueError(f"mode must be one of {RANKING_MODES}, not {mode!r}")
    rate = col("on_time_rate_pct")
    order = (
        [rate.asc(), desc("airline")] if mode == "bottom" else [rate.desc(), "airline"]
    )
    ranked = rank_rows(
        carriers.select("airline", rate), order, None if mode == "all" else k
    )
    return ranked.select(
        "rank",
        "airline",
        rate,
        bucketize(rate, ON_TIME_THRESHOLDS).alias("on_time_band"),
    )


def carrier_profile(carriers: DataFrame, airline: str | None = None) -> DataFrame:
    """Return delay frequency, severity and minutes recovered for one carrier or all carriers."""
    selected = (
        carriers if airline is None else carriers.filter(col("airline") == airline)
    )
    metrics = {
        "frequency": F.round(100 - col("on_time_rate_pct"), 2),
        "severity": _severity(),
        "recovery": F.round(col("avg_dep_delay_min") - col("avg_arr_delay_min"), 2),
    }
    return selected.select(
        "airline", *(F.round(value, 1).alias(name) for name, value in metrics.items())
    )


def carrier_quadrants(carriers: DataFrame) -> DataFrame:
    """Assign each carrier a frequency/severity quadrant relative to the unweighted means."""
    profiles = materialize(carrier_profile(carriers))
    means = struct(
        rounded_mean("frequency", 1).alias("mean_frequency"),
        rounded_mean("severity", 1).alias("mean_severity"),
    )
    with_means = profiles.withColumn("means", profiles.agg(means).scalar())
    is_frequent = col("frequency") > col("means.mean_frequency")
    is_severe = col("severity") > col("means.mean_severity")
    quadrant = (
        when(is_frequent & is_severe, "Worst")
        .when(is_frequent, "Frequent but Mild")
        .when(is_severe, "Rare but Severe")
        .otherwise("Best")
    )
    return with_means.select(*profiles.columns, "means.*", quadrant.alias("quadrant"))


def carrier_highlights(carriers: DataFrame) -> DataFrame:
    """Return the best and worst carriers by on-time rate and severity, plus the mean rate."""
    rate = col("on_time_rate_pct")
    severity = _severity()
    highlights = {
        "best_on_time": (rate, -rate),
        "worst_on_time": (rate, rate),
        "mildest": (severity, severity),
        "severest": (severity, -severity),
    }
    highlight_exprs = [
        min_by(
            struct(lit(name).alias("highlight"), "airline", value.alias("value")),
            struct(sort_key, "airline"),
        )
        for name, (value, sort_key) in highlights.items()
    ]
    summary = carriers.agg(
        array_compact(array(*highlight_exprs)).alias("winners"),
        rounded_mean(rate, 1).alias("mean_on_time_pct"),
    )
    return summary.select(inline("winners"), "mean_on_time_pct")


def carrier_cause_matrix(carriers: DataFrame) -> DataFrame:
    """Return mean delay minutes per carrier and cause in long format, with a severity rank."""
    scored = carriers.select("airline", *MATRIX_LABELS, _severity().alias("severity"))
    ranked = rank_rows(scored, [desc("severity"), "airline"], name="carrier_rank")
    cause_exprs = [
        F.round(_zero_if_null(name), 1).alias(label)
        for name, label in MATRIX_LABELS.items()
    ]
    return ranked.unpivot(["airline", "carrier_rank"], cause_exprs, "cause", "minutes")


def _severity() -> Column:
    return F.round(sum(_zero_if_null(name) for name in CAUSE_MEANS.values()), 2)


def _zero_if_null(name: str) -> Column:
    return coalesce(name, lit(0.0))
