"""Feature sets and hyperparameters for the pre-departure and post-departure model variants."""

from dataclasses import dataclass

from legwork.operators.requests import POST, PRE
from legwork.schemas import HISTORY_COLUMNS, WEATHER_FLAGS, WEATHER_MEASURES

# Maps each categorical column to the feature that holds its index.
CATEGORY_FEATURES = {
    name: f"{name}_idx" for name in ("Reporting_Airline", "Origin", "Dest")
}

_SCHEDULE_FEATURES = ("Month", "DayOfWeek", "DepHour", "CRSDepTime", "Distance")
_CONTEXT_FEATURES = (
    *WEATHER_MEASURES.values(),
    *WEATHER_FLAGS,
    *HISTORY_COLUMNS,
    *CATEGORY_FEATURES.values(),
)


@dataclass(frozen=True)
class GBTConfig:
    """Hyperparameters for a gradient-boosted tree model."""

    trees: int = 150
    step: float = 0.05
    depth: int = 6
    bins: int = 512
    seed: int = 42


@dataclass(frozen=True)
class ModelVariant:
    """Configuration for a late-arrival classifier and a delay regressor sharing a feature set."""

    name: str
    endpoint: str
    description: str
    features: tuple[str, ...]
    classifier: GBTConfig = GBTConfig()
    regressor: GBTConfig = GBTConfig()


POST_DEPARTURE = ModelVariant(
    name="post_departure",
    endpoint=POST,
    description="with DepDelay feature",
    features=(
        *_SCHEDULE_FEATURES,
        "DepDelay",
        "flight_leg",
        "prev_arr_delay",
        "cumulative_delay_prior",
        "inherited_delay",
        *_CONTEXT_FEATURES,
    ),
    regressor=GBTConfig(trees=50, step=0.1),
)

PRE_DEPARTURE = ModelVariant(
    name="pre_departure",
    endpoint=PRE,
    description="without DepDelay feature",
    features=(
        *_SCHEDULE_FEATURES,
        "flight_leg",
        "prev_arr_delay",
        "inherited_delay",
        "cumulative_delay_prior",
        *_CONTEXT_FEATURES,
    ),
)

VARIANTS = (POST_DEPARTURE, PRE_DEPARTURE)
