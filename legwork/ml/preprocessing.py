"""Label, impute and index the feature table to produce model inputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    rint,
    struct,
    when,
)

from legwork.functions.figures import exact_mean, is_late
from legwork.ml.variants import CATEGORY_FEATURES
from legwork.operators.joins import broadcast_if_small, join_lookup
from legwork.operators.ordering import OrderedScan
from legwork.operators.quality import aggregate_to_rows
from legwork.operators.rotations import ROTATION_KEY
from legwork.schemas import (
    HISTORY_COLUMNS,
    LAST_TRAINING_YEAR,
    ON_TIME_MINUTES,
    TEST_YEAR,
    WEATHER_MEASURES,
)
from legwork.sources.files import Storage

TRAIN, TEST, UNUSED = "train", "test", "unused"

# Columns whose nulls are imputed with the training mean.
MEAN_IMPUTED_COLUMNS = (
    "prev_arr_delay",
    "inherited_delay",
    "delay_recovery",
    *WEATHER_MEASURES.values(),
    *(name for name in HISTORY_COLUMNS if name != "route_total_flights"),
)

# Columns that can still be null after mean imputation. Rows with such nulls are either dropped
# or filled with the same defaults used for fields omitted from a prediction request.
DEFAULT_FILL_VALUES = {
    "Distance": 0.0,
    "flight_leg": 1,
    "is_low_visibility": 0,
    "is_high_wind": 0,
    "has_precipitation": 0,
    "route_total_flights": 0,
}
SKIP, FILL = "skip", "fill"

# Integer delays up to this magnitude can be summed across legs without floating-point error.
_MAX_EXACT_MINUTES = 1 << 20

_CATEGORY_SCHEMA = (
    "column_name string, value string, train_rows bigint, category_index int"
)


def temporal_split(
    df: DataFrame, train_through: int = LAST_TRAINING_YEAR, test_year: int = TEST_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets by year, with partition pruning on stored tables."""
    return df.filter(col("Year") <= train_through), df.filter(col("Year") == test_year)


def split_name(
    train_through: int = LAST_TRAINING_YEAR, test_year: int = TEST_YEAR
) -> Column:
    """Map ``Year`` to ``train``, ``test`` or ``unused``."""
    year = col("Year")
    return (
        when(year <= train_through, TRAIN)
        .when(year == test_year, TEST)
        .otherwise(UNUSED)
    )


def split_summary(
    features: DataFrame,
    train_through: int = LAST_TRAINING_YEAR,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Return the flight count, label statistics and complete-row count for each split."""
    return features.groupBy(split_name(train_through, test_year).alias("split")).agg(
        F.count("*").alias("flights"),
        count_if(is_late()).alias("late_flights"),
        exact_mean("ArrDelay").alias("mean_label_reg"),
        count_if(_is_complete()).alias("complete_rows"),
    )


def add_delay_labels(df: DataFrame, threshold: float = ON_TIME_MINUTES) -> DataFrame:
    """Add ``label_cls`` (1 for a late arrival) and ``label_reg`` (the delay in minutes)."""
    delay = col("ArrDelay")
    return df.withColumns(
        {"label_cls": (delay > threshold).cast("int"), "label_reg": delay}
    )


def build_labelled_dataset(features: DataFrame, missing: str = SKIP) -> DataFrame:
    """Add labels and prior delay to the feature table, dropping or filling incomplete rows.

    A leg's prior delay is the previous leg's cumulative delay, which avoids target leakage.
    ``features`` must therefore contain complete days. Integer delays can be subtracted from the
    cumulative delay exactly, so only rotations with fractional or very large delays need a join.
    """
    if missing not in (SKIP, FILL):
        raise ValueError(f"missing must be {SKIP!r} or {FILL!r}, not {missing!r}")
    eligible_df = features.filter(_is_complete()) if missing == SKIP else features
    delay = col("ArrDelay")
    cumulative = col("cumulative_delay")
    prior_col = "cumulative_delay_prior"
    legs = features.filter(col("flight_leg").isNotNull())
    inexact_legs = legs.filter(
        (delay != rint(delay)) | (F.abs(delay) > _MAX_EXACT_MINUTES)
    )
    inexact_rotations = broadcast_if_small(
        inexact_legs.select(*ROTATION_KEY).distinct()
    )
    prior_delays = join_lookup(legs, inexact_rotations, ROTATION_KEY, "semi").select(
        *ROTATION_KEY,
        (col("flight_leg") + 1).alias("flight_leg"),
        cumulative.alias(prior_col),
    )
    join_keys = [*ROTATION_KEY, "flight_leg"]
    labelled_df = join_lookup(
        add_delay_labels(eligible_df), broadcast_if_small(prior_delays), join_keys
    )
    labelled_df = labelled_df.withColumn(
        prior_col, coalesce(prior_col, cumulative - delay)
    )
    return labelled_df.fillna({prior_col: 0.0, **DEFAULT_FILL_VALUES})


def fill_values(train: DataFrame) -> dict[str, float]:
    """Return the training mean of each mean-imputed column, or 0 if it has no non-null values."""
    return (
        train.agg(*(_fill_value(col(n)).alias(n) for n in MEAN_IMPUTED_COLUMNS))
        .first()
        .asDict()
    )


def compute_imputation_stats(
    features: DataFrame,
    train_through: int = LAST_TRAINING_YEAR,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Return the fill value and the train and test null counts for each mean-imputed column."""
    split = split_name(train_through, test_year)
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            _fill_value(when(split == TRAIN, col(name))).alias("fill_value"),
            count_if((split == TRAIN) & col(name).isNull()).alias("train_filled"),
            count_if((split == TEST) & col(name).isNull()).alias("test_filled"),
        )
        for name in MEAN_IMPUTED_COLUMNS
    ]
    return aggregate_to_rows(features, column_stats)


def index_categories(
    flights: DataFrame, is_training: Column | None = None
) -> DataFrame:
    """Index each categorical column's values from 0, by descending training frequency.

    Values unseen in training share a fallback index, one past the last regular index.
    By default all rows are training rows.
    """
    training_flag = lit(True) if is_training is None else is_training
    unpivoted = flights.select(
        training_flag.alias("training"), *CATEGORY_FEATURES
    ).unpivot("training", list(CATEGORY_FEATURES), "column_name", "value")
    counts = unpivoted.groupBy("column_name", "value").agg(
        count_if("training").alias("train_rows")
    )
    index_scan = OrderedScan(
        keys=["column_name"],
        order=[desc("train_rows"), "value"],
        totals={"category_index": (col("train_rows") > 0).cast("int")},
    )
    indexed = index_scan.in_blocks(counts)
    return indexed.withColumn("category_index", col("category_index").cast("int"))


@dataclass(frozen=True)
class Preprocessor:
    """Mean imputer and category indexer, fitted on training data and applicable to any split."""

    fill_values: Mapping[str, float]
    categories: DataFrame
    spare_indexes: Mapping[str, int]

    @classmethod
    def fit(cls, train: DataFrame) -> "Preprocessor":
        """Fit on all training flights, including incomplete rows that are dropped later."""
        categories = broadcast_if_small(index_categories(train))
        cardinalities = dict(categories.groupBy("column_name").count().collect())
        return cls(
            fill_values(train),
            categories,
            {n: cardinalities.get(n, 0) for n in CATEGORY_FEATURES},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load a preprocessor written by :meth:`save`."""
        metadata = Storage(spark).read_note(f"{path}/values.json")
        categories = spark.read.schema(_CATEGORY_SCHEMA).parquet(f"{path}/categories")
        return cls(
            metadata["fill_values"],
            broadcast_if_small(categories),
            metadata["spare_indexes"],
        )

    def save(self, path: str) -> None:
        """Write the category table as Parquet, and the fill values and fallback indexes as JSON."""
        self.categories.write.parquet(f"{path}/categories", mode="overwrite")
        metadata = {
            "fill_values": self.fill_values,
            "spare_indexes": self.spare_indexes,
        }
        Storage(self.categories.sparkSession).write_note(
            f"{path}/values.json", metadata
        )

    @property
    def category_counts(self) -> dict[str, int]:
        """The cardinality of each index feature, including the fallback index."""
        return {
            feature: self.spare_indexes[name] + 1
            for name, feature in CATEGORY_FEATURES.items()
        }

    @property
    def most_categories(self) -> int:
        """The maximum cardinality of any index feature, including the fallback index."""
        return max(self.category_counts.values())

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute nulls with the training means and add the three ``_idx`` columns."""
        df = df.fillna(
            {n: value for n, value in self.fill_values.items() if n in df.columns}
        )
        for name, feature in CATEGORY_FEATURES.items():
            index_lookup = self.categories.filter(col("column_name") == name).select(
                col("value").alias(name), col("category_index").alias(feature)
            )
            df = join_lookup(df, index_lookup, [name]).fillna(
                {feature: self.spare_indexes[name]}
            )
        return df

    def assemble(
        self, df: DataFrame, features: Sequence[str], output_col: str = "features"
    ) -> DataFrame:
        """Add the feature vector to a transformed DataFrame, marking index features as nominal."""
        nominal_metadata = {
            feature: {"ml_attr": {"type": "nominal", "num_vals": count}}
            for feature, count in self.category_counts.items()
        }
        input_cols = [f"_{feature}" for feature in features]
        numeric_exprs = (
            to_numeric_feature(feature).alias(
                alias, metadata=nominal_metadata.get(feature, {})
            )
            for feature, alias in zip(features, input_cols)
        )
        assembler = VectorAssembler(inputCols=input_cols, outputCol=output_col)
        return assembler.transform(df.select("*", *numeric_exprs)).drop(*input_cols)


def prepare_model_inputs(
    features: DataFrame,
    train_through: int = LAST_TRAINING_YEAR,
    test_year: int = TEST_YEAR,
    missing: str = SKIP,
) -> DataFrame:
    """Return the preprocessed train and test rows with a ``split`` column."""
    preprocessor = Preprocessor.fit(
        temporal_split(features, train_through, test_year)[0]
    )
    labelled_df = build_labelled_dataset(features, missing).withColumn(
        "split", split_name(train_through, test_year)
    )
    return preprocessor.transform(labelled_df.filter(col("split") != UNUSED))


def to_numeric_feature(feature: str) -> Column:
    """Cast a feature to double; remaining nulls, e.g. from an invalid request time, become 0."""
    return coalesce(col(feature).cast("double"), lit(0.0))


def _fill_value(value: Column) -> Column:
    return coalesce(avg(value), lit(0.0))


def _is_complete() -> Column:
    all_non_null = lit(True)
    for name in DEFAULT_FILL_VALUES:
        all_non_null &= col(name).isNotNull()
    return all_non_null
