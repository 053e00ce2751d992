"""Test that training rows get exact prior delays without shuffling the feature table."""

from legwork.ml.preprocessing import FILL, build_labelled_dataset
from legwork.operators.features import build_features
from legwork.operators.joins import BROADCAST_LIMIT_SETTING
from legwork.operators.rotations import rotation_features
from legwork.workspace import materialize_parquet
from tests.support import (
    flights,
    create_clean_weather_df,
    get_physical_plan,
    rows,
    settings,
)

DELAYS_BY_TAIL_NUMBER = {
    "N1": [5, -12, 40],
    "N2": [0.1, 0.2, 7, 3],
    "N3": [3, 1e300, 4],
    None: [8, 0.5],
}
PRIOR_DELAY_COLUMNS = ("Tail_Number", "CRSDepTime", "cumulative_delay_prior")


def test_prior_delays_are_exact_without_shuffle(spark, zones):
    legs = [
        {
            "Tail_Number": tail_number,
            "CRSDepTime": 600 + 100 * leg_index,
            "ArrDelay": delay,
        }
        for tail_number, delays in DELAYS_BY_TAIL_NUMBER.items()
        for leg_index, delay in enumerate(delays)
    ]
    flights_df = materialize_parquet(flights(spark, *legs), "flights")
    features_df = materialize_parquet(
        build_features(flights_df, create_clean_weather_df(spark), zones), "features"
    )
    expected = rows(rotation_features(flights_df), *PRIOR_DELAY_COLUMNS)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        labelled_df = build_labelled_dataset(features_df, FILL)
        assert ") Exchange" not in get_physical_plan(labelled_df)
        assert rows(labelled_df, *PRIOR_DELAY_COLUMNS) == expected
        with settings(spark, {BROADCAST_LIMIT_SETTING: 1}):
            assert (
                rows(build_labelled_dataset(features_df, FILL), *PRIOR_DELAY_COLUMNS)
                == expected
            )
