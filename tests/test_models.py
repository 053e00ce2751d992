"""Tests for preprocessing, metrics and the model jobs. A low tree count keeps them fast."""

import json
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from legwork.ml import metrics, preprocessing
from legwork.ml.variants import POST_DEPARTURE, PRE_DEPARTURE, VARIANTS, GBTConfig
from legwork.operators.features import build_features
from legwork.plans.features import read_features
from legwork.queries.inputs import Inputs
from legwork.sources.tables import create_small_dataframe
from legwork.workspace import materialize
from tests.support import get_data_dir, flights, create_clean_weather_df, rows, values

SMALL_BOOSTING_PARAMS = GBTConfig(trees=3, step=0.3, depth=3)
POST, PRE = (
    replace(v, classifier=SMALL_BOOSTING_PARAMS, regressor=SMALL_BOOSTING_PARAMS)
    for v in VARIANTS
)


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, get_data_dir("sf0.001"))


@pytest.fixture(scope="module")
def tiny(spark, zones):
    """Build features for five training flights and one test flight with an unseen carrier.

    Only one of the training flights has weather data.
    """
    legs = [{"Reporting_Airline": code, "Origin": "BNA"} for code in "ccba"]
    legs += [
        {"Reporting_Airline": "c"},
        {"Reporting_Airline": "new", "FlightDate": "2024-07-01"},
    ]
    rain_fields = {"vsby": 1, "sknt": 5, "wxcodes": "RA"}
    weather_df = create_clean_weather_df(
        spark,
        rain_fields | {"tmpf": 70},
        rain_fields | {"valid": "2024-07-01 16:00", "dwpf": 50},
    )
    return materialize(build_features(flights(spark, *legs), weather_df, zones))


def test_variants_have_expected_config_and_no_target_leakage():
    assert (len(POST_DEPARTURE.features), len(PRE_DEPARTURE.features)) == (31, 30)
    assert set(POST_DEPARTURE.features) - set(PRE_DEPARTURE.features) == {"DepDelay"}
    assert not {"ArrDelay", "cumulative_delay", "delay_recovery"} & set(
        POST_DEPARTURE.features
    )
    base_config = GBTConfig(trees=150, step=0.05, depth=6, bins=512, seed=42)
    assert PRE_DEPARTURE.classifier == PRE_DEPARTURE.regressor == base_config
    assert POST_DEPARTURE.classifier == base_config
    assert POST_DEPARTURE.regressor == replace(base_config, trees=50, step=0.1)


def test_imputation_and_category_indexes_are_fit_on_training_years(tiny):
    columns = (
        "split",
        "Reporting_Airline",
        "Reporting_Airline_idx",
        "temperature",
        "dewpoint",
    )
    expected = [("test", "new", 3, 70.0, 50.0), ("train", "c", 0, 70.0, 0.0)]
    assert rows(preprocessing.prepare_model_inputs(tiny), *columns) == expected
    imputed_df = preprocessing.prepare_model_inputs(tiny, missing=preprocessing.FILL)
    assert dict(values(imputed_df, *columns[1:3])) == {"c": 0, "a": 1, "b": 2, "new": 3}
    assert imputed_df.dropna(subset=POST.features).count() == 6


def test_indexed_columns_are_categorical_in_vector_metadata(tiny):
    preprocessor = preprocessing.Preprocessor.fit(tiny)
    assembled_df = preprocessor.assemble(
        preprocessor.transform(preprocessing.build_labelled_dataset(tiny)), PRE.features
    )
    nominal_attrs = assembled_df.schema["features"].metadata["ml_attr"]["attrs"][
        "nominal"
    ]
    assert [(attr["idx"], attr["num_vals"]) for attr in nominal_attrs] == [
        (27, 5),
        (28, 3),
        (29, 2),
    ]


def test_features_are_bit_identical_regardless_of_own_arrival_delay(spark, zones):
    target_delays = {"N1": 20.2, "N2": 500.7, "N3": 1e17}
    legs = [
        {
            "FlightDate": "2024-07-01",
            "Tail_Number": tail_number,
            "CRSDepTime": dep_time,
            "ArrDelay": delay,
        }
        for tail_number, target_delay in target_delays.items()
        for dep_time, delay in ((800, 7.1), (1200, target_delay))
    ]
    features_df = materialize(
        build_features(flights(spark, {}, *legs), create_clean_weather_df(spark), zones)
    )
    second_legs_df = preprocessing.prepare_model_inputs(
        features_df, missing="fill"
    ).filter("flight_leg = 2")
    vectors = values(second_legs_df, *POST.features)
    assert vectors == vectors[:1] * 3
    assert vectors[0][POST.features.index("cumulative_delay_prior")] == 7.1


def test_metrics_match_numpy_reference(spark):
    rng = random.Random(7)
    delays = np.array([rng.randrange(-10, 40) for _ in range(300)], float)
    scores = delays // 10 * 10 + [rng.choice([-10, 0, 10]) for _ in delays]
    scored_df = create_small_dataframe(
        spark, zip(delays, scores), "ArrDelay double, score double"
    )
    is_late, predicted_late = delays > 15, scores > 15
    auc = (np.sign(scores[is_late][:, None] - scores[~is_late]).mean() + 1) / 2
    f1 = sum(
        y_true.mean() * 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())
        for y_true, y_pred in ((is_late, predicted_late), (~is_late, ~predicted_late))
    )
    expected = (
        300,
        is_late.sum(),
        *np.round([auc, f1, (is_late == predicted_late).mean()], 4),
    )
    assert values(metrics.classification_metrics(scored_df, col("score"), 15)) == [
        expected
    ]

    mse = ((scores - delays) ** 2).mean()
    expected = (
        300,
        round(mse**0.5, 2),
        round(abs(scores - delays).mean(), 2),
        round(1 - mse / delays.var(), 4),
    )
    assert values(metrics.regression_metrics(scored_df, col("score"))) == [expected]
    assert values(metrics.classification_metrics(scored_df.limit(0), col("score"))) == [
        (0, 0, None, None, None)
    ]
