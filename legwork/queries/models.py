"""Queries for preparing model inputs, training and evaluating models, and scoring requests.

Training queries always retrain. Queries that use saved bundles reuse those trained by this Spark
application on the same data files, training them first if none exist. Each query that needs the
feature table writes its own copy.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from legwork.functions.figures import fixed_point_sum, mean_from_fixed_point_sum
from legwork.ml import metrics, monitoring, preprocessing, validation
from legwork.ml.bundles import Bundle
from legwork.ml.variants import (
    CATEGORY_FEATURES,
    POST_DEPARTURE,
    PRE_DEPARTURE,
    VARIANTS,
    ModelVariant,
)
from legwork.operators import history, requests
from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.plans import layout, rebuild, scoring, training
from legwork.plans.features import read_features
from legwork.queries.inputs import Inputs, union_labelled_results
from legwork.queries.reports import publish_documents, route_distances
from legwork.schemas import (
    LAST_TRAINING_YEAR,
    MONTH_COLUMNS,
    ON_TIME_MINUTES,
    TEST_YEAR,
    WEATHER_MEASURES,
)
from legwork.session import run_concurrently
from legwork.sources import tables
from legwork.sources.files import Storage
from legwork.sources.store import ServingStore
from legwork.workspace import scratch_folder, shared_folder

_TRAINING_SOURCES = ("raw_flights", "raw_weather", "hub_zones")
_PREDICTIONS_METADATA_FILE = "latest_predictions.json"


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each split's size, labels and number of rows usable by the models."""
    return preprocessing.split_summary(Inputs(spark, data_dir).derived_features())


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training means used for imputation and the number of values each fills."""
    return preprocessing.compute_imputation_stats(
        Inputs(spark, data_dir).derived_features()
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index of each carrier, origin and destination seen through the test year."""
    flights_df = Inputs(spark, data_dir).flights().filter(col("Year") <= TEST_YEAR)
    return preprocessing.index_categories(flights_df, col("Year") <= LAST_TRAINING_YEAR)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled rows with the 31 features used by the post-departure models."""
    return preprocessing.prepare_model_inputs(
        _load_features(Inputs(spark, data_dir))
    ).select(
        "split",
        "Tail_Number",
        "FlightDate",
        "label_cls",
        "label_reg",
        *POST_DEPARTURE.features,
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate departure delay and inherited delay as baseline predictors of late arrival."""
    inputs = Inputs(spark, data_dir)
    _, test_df = preprocessing.temporal_split(inputs.flights())
    evaluate = partial(metrics.classification_metrics, late_above=ON_TIME_MINUTES)
    inherited_delay = coalesce("inherited_delay", lit(0.0))
    baselines = {
        "dep_delay": lambda: evaluate(test_df, col("DepDelay")),
        "inherited_delay": lambda: evaluate(inputs.legs(test_df), inherited_delay),
    }
    return union_labelled_results(spark, "baseline", baselines)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate departure delay and the historical route mean as arrival delay baselines."""
    train_df, test_df = preprocessing.temporal_split(Inputs(spark, data_dir).flights())
    route_keys = history.HISTORY_KEYS["route"]
    agg_exprs = fixed_point_sum("ArrDelay").alias("past_delay"), count(
        "ArrDelay"
    ).alias("past_flights")
    routes_df = broadcast_if_small(train_df.groupBy(*route_keys).agg(*agg_exprs))
    global_mean = (
        routes_df.agg(
            mean_from_fixed_point_sum(F.sum("past_delay"), F.sum("past_flights"))
        ).first()[0]
        or 0.0
    )
    route_mean = coalesce(
        mean_from_fixed_point_sum(col("past_delay"), col("past_flights")),
        lit(global_mean),
    )
    baselines = {"dep_delay": col("DepDelay"), "route_mean": route_mean}
    return metrics.compare_estimates(
        join_lookup(test_df, routes_df, route_keys), baselines, "baseline"
    )


def train_post_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the post-departure models, which use the departure delay."""
    return _train(Inputs(spark, data_dir), POST_DEPARTURE)


def train_pre_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the pre-departure models."""
    return _train(Inputs(spark, data_dir), PRE_DEPARTURE)


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both saved bundles on the held-out year and return their stored metrics."""
    inputs = Inputs(spark, data_dir)
    processed_dir = inputs.store_features()
    store = ServingStore(spark, scratch_folder(spark, "store"))
    models_dir = saved_models(inputs, processed=processed_dir)
    results_dir = scratch_folder(spark, "results")
    return training.flat_metrics(
        training.evaluate_saved_models(store, processed_dir, models_dir, results_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important features for each saved classifier."""
    return training.feature_importance(spark, saved_models(Inputs(spark, data_dir)))


def score_test_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full training set and score every held-out flight with both variants."""
    inputs = Inputs(spark, data_dir)
    path = scratch_folder(spark, layout.TEST_YEAR_PREDICTIONS)
    predictions_df = training.score_test_year(spark, inputs.store_features(), path)
    Storage(spark).write_note(
        f"{_project_folder(inputs)}/{_PREDICTIONS_METADATA_FILE}", path
    )
    return predictions_df.drop(*MONTH_COLUMNS)


def model_errors_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration and error per carrier from stored predictions for the held-out year."""
    metadata_path = (
        f"{_project_folder(Inputs(spark, data_dir))}/{_PREDICTIONS_METADATA_FILE}"
    )
    path = Storage(spark).read_note(metadata_path)
    predictions_df = (
        tables.read_partitioned(spark, path)
        if path
        else score_test_year(spark, data_dir)
    )
    return training.model_errors_by_carrier(predictions_df)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the pre-departure classifier on 2022, 2023 and 2024, training on prior years."""
    return validation.yearly_backtest(_load_features(Inputs(spark, data_dir)))


def tune_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the pre-departure classifier's depth and step size, validating on 2023."""
    return validation.tune_classifier(_load_features(Inputs(spark, data_dir)))


def rebuild_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full rebuild that stops after the weather checkpoint, then resume it."""
    inputs = Inputs(spark, data_dir)
    root_dir = scratch_folder(spark, "rebuild")
    raw_dfs = inputs.table("raw_flights"), inputs.table("raw_weather")
    raw_data = rebuild.RawData(
        _data_version(inputs), *raw_dfs, inputs.zones(), inputs.airports()
    )
    rebuild.rebuild_all(raw_data, root_dir, stop_after=layout.FLIGHTS_WITH_WEATHER)
    return rebuild.rebuild_all(raw_data, root_dir)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each prediction request and list its invalid fields."""
    return requests.validate_requests(Inputs(spark, data_dir).table("score_requests"))


def prepare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert prediction requests to typed model inputs and add the route distance."""
    requests_df = Inputs(spark, data_dir).table("score_requests")
    prepared_df = requests.prepare_requests(
        requests_df, route_distances(spark, data_dir)
    )
    return prepared_df.drop("received_at", "errors")


def requests_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the prepared requests with historical route, carrier and origin features."""
    prepared_df = prepare_requests(spark, data_dir)
    flights_df = Inputs(spark, data_dir).flights()
    return requests.with_recorded_history(prepared_df, flights_df, LAST_TRAINING_YEAR)


def score_pre_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pre-departure requests with the saved pre-departure models."""
    return _score(Inputs(spark, data_dir), PRE_DEPARTURE)


def score_post_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score post-departure requests with the saved post-departure models."""
    return _score(Inputs(spark, data_dir), POST_DEPARTURE)


def monitor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and log all requests, then evaluate predictions against outcomes per model and day."""
    inputs = Inputs(spark, data_dir)
    store = ServingStore(spark, scratch_folder(spark, "store"))
    folders = prepare_scoring_folders(inputs)
    score = partial(scoring.score_request_table, inputs.table("score_requests"))
    run_concurrently(
        spark, *(partial(score, v.name, *folders, store) for v in VARIANTS)
    )
    return scoring.monitor_predictions(store, inputs.table("request_outcomes"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric feature drift from the training set in the held-out year and in requests."""
    features_df, prepared_df = run_concurrently(
        spark,
        partial(_load_features, Inputs(spark, data_dir)),
        partial(prepare_requests, spark, data_dir),
    )
    splits = preprocessing.temporal_split(features_df)
    means = preprocessing.fill_values(splits[0])
    train_df, test_df = (
        preprocessing.build_labelled_dataset(split).fillna(means) for split in splits
    )
    valid_df = prepared_df.filter(col("status") == requests.OK)
    requests_df = valid_df.fillna(
        {name: means[name] for name in WEATHER_MEASURES.values()}
    )
    numeric_cols = [
        name
        for name in POST_DEPARTURE.features
        if name not in CATEGORY_FEATURES.values()
    ]
    return monitoring.feature_drift(
        train_df, {"test": test_df, "requests": requests_df}, numeric_cols
    )


def saved_models(
    inputs: Inputs,
    variants: Sequence[ModelVariant] = VARIANTS,
    processed: str | None = None,
) -> str:
    """Train any missing variants and return the models folder for these inputs."""
    models_dir = _project_folder(inputs)
    if missing := [
        v for v in variants if not Bundle.is_saved(inputs.spark, models_dir, v.name)
    ]:
        training.train_models(
            inputs.spark, processed or inputs.store_features(), models_dir, missing
        )
    return models_dir


def prepare_scoring_folders(
    inputs: Inputs, variants: Sequence[ModelVariant] = VARIANTS
) -> list[str]:
    """Concurrently prepare the models folder and a results folder with the routes document."""
    return run_concurrently(
        inputs.spark,
        partial(saved_models, inputs, variants),
        partial(publish_documents, inputs.spark, inputs.folder, "routes"),
    )


def _train(inputs: Inputs, variant: ModelVariant) -> DataFrame:
    folders = inputs.store_features(), _project_folder(inputs)
    return training.train_models(inputs.spark, *folders, [variant])


def _score(inputs: Inputs, variant: ModelVariant) -> DataFrame:
    models_dir, results_dir = prepare_scoring_folders(inputs, [variant])
    store = ServingStore(inputs.spark, scratch_folder(inputs.spark, "store"))
    return scoring.score_request_table(
        inputs.table("score_requests"), variant.name, models_dir, results_dir, store
    )


def _load_features(inputs: Inputs) -> DataFrame:
    return read_features(inputs.spark, inputs.store_features())


def _project_folder(inputs: Inputs) -> str:
    """Return a path in the application's shared folder, keyed by the training data fingerprint."""
    return f"{shared_folder(inputs.spark)}/models-{_data_version(inputs)}"


def _data_version(inputs: Inputs) -> str:
    return tables.file_fingerprint(inputs.spark, *map(inputs.path, _TRAINING_SOURCES))
