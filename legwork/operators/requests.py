"""Validate raw prediction requests and parse them into typed model inputs.

Apart from deduplication and the distance lookup, these transformations are plain projections. All
of them also support streaming DataFrames.
"""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    lit,
    transform,
    try_multiply,
    when,
    zip_with,
)

from legwork.functions import parsing
from legwork.operators.history import attach_history
from legwork.operators.joins import join_lookup
from legwork.schemas import (
    HISTORY_COLUMNS,
    ROUTE_COLUMNS,
    WEATHER_FLAGS,
    WEATHER_MEASURES,
)

PRE, POST = "pre", "post"
OK = "ok"
INVALID = "invalid"
UNKNOWN_ROUTE = "unknown_route"


class Field(NamedTuple):
    """Specification of a request field: its type, whether it is required, and its default."""

    kind: str
    required: bool = False
    default: float | None = None


# Request fields, in the order in which validation errors are reported.
REQUEST_FIELDS = {
    "Reporting_Airline": Field("text", required=True),
    "Origin": Field("airport", required=True),
    "Dest": Field("airport", required=True),
    "Month": Field("whole", required=True),
    "DayOfWeek": Field("whole", required=True),
    "DepHour": Field("whole", required=True),
    "CRSDepTime": Field("whole"),
    "Distance": Field("number"),
    "DepDelay": Field("number", default=0.0),
    "flight_leg": Field("whole", default=1),
    "prev_arr_delay": Field("number", default=0.0),
    "cumulative_delay_prior": Field("number", default=0.0),
    "inherited_delay": Field("number", default=0.0),
    **dict.fromkeys(WEATHER_MEASURES.values(), Field("number")),
    **dict.fromkeys(WEATHER_FLAGS, Field("whole", default=0)),
    **dict.fromkeys(HISTORY_COLUMNS, Field("number", default=0.0)),
}

ENVELOPE_COLUMNS = ("request_id", "received_at", "endpoint")
REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp, endpoint string, "
    + ", ".join(f"{name.lower()} string" for name in REQUEST_FIELDS)
)

_AIRPORT_CODE = r"\A[A-Za-z]{3}\z"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with ``is_valid`` and a comma-separated list of invalid fields."""
    errors = col("errors")
    normalized = normalize_requests(requests)
    return normalized.select(
        "request_id", (errors == "").alias("is_valid"), errors
    ).distinct()


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Return each row's envelope, validation ``errors`` and typed fields with defaults applied.

    Blank fields and absent columns are treated as missing. ``DepDelay`` is read only for
    post-departure requests. Value ranges are not validated.
    """
    input_columns = {
        name.lower(): col(name).cast("string") for name in requests.columns
    }
    raw_fields = {
        name: input_columns.get(name.lower(), lit(None).cast("string"))
        for name in REQUEST_FIELDS
    }
    endpoint = col("endpoint")
    raw_fields["DepDelay"] = when(endpoint == POST, raw_fields["DepDelay"])

    # Parse the fields as arrays. With thirty separate conversions, codegen would produce a single
    # method too large for the JVM to optimise.
    numeric_fields = [
        name
        for name, field in REQUEST_FIELDS.items()
        if field.kind in ("whole", "number")
    ]
    # Non-numeric fields get a null placeholder so that both arrays align with ``REQUEST_FIELDS``.
    numeric_strings = array(
        *(
            raw_fields[name] if name in numeric_fields else lit(None)
            for name in REQUEST_FIELDS
        )
    )
    parsed = requests.select(
        *ENVELOPE_COLUMNS,
        array(*raw_fields.values()).alias("texts"),
        raw_fields["Reporting_Airline"].alias("Reporting_Airline"),
        *(parsing.airport_code(raw_fields[name]).alias(name) for name in ROUTE_COLUMNS),
        transform(numeric_strings, parsing.to_number).alias("numbers"),
    )
    field_errors = zip_with(
        arrays_zip("texts", "numbers"), _field_rules(), _field_error
    )
    endpoint_error = when(endpoint.isin(PRE, POST), None).otherwise("endpoint")
    errors = concat_ws(",", endpoint_error, field_errors).alias("errors")

    typed_fields = {}
    for name in numeric_fields:
        value = coalesce(
            get("numbers", list(REQUEST_FIELDS).index(name)),
            lit(REQUEST_FIELDS[name].default),
        )
        typed_fields[name] = (
            value.try_cast("int") if REQUEST_FIELDS[name].kind == "whole" else value
        )
    default_dep_time = try_multiply(typed_fields["DepHour"], lit(100))
    typed_fields["CRSDepTime"] = coalesce(typed_fields["CRSDepTime"], default_dep_time)
    typed_fields["DepDelay"] = when(endpoint == POST, typed_fields["DepDelay"])
    return parsed.withColumns(typed_fields).select(
        *ENVELOPE_COLUMNS, errors, *REQUEST_FIELDS
    )


def resolve_distance(requests: DataFrame, distances: DataFrame) -> DataFrame:
    """Replace the supplied ``Distance`` with the route lookup value and add a ``status`` column."""
    with_distance = join_lookup(requests.drop("Distance"), distances, ROUTE_COLUMNS)
    status = (
        when(col("errors") != "", INVALID)
        .when(col("Distance").isNull(), UNKNOWN_ROUTE)
        .otherwise(OK)
    )
    return with_distance.withColumn("status", status)


def prepare_requests(requests: DataFrame, distances: DataFrame) -> DataFrame:
    """Return one row per request with its envelope, ``status``, ``errors`` and model inputs.

    Model inputs are null unless the status is ok. Redeliveries are exact duplicates: batch input
    is deduplicated by a hash aggregation over whole rows, while streaming input keeps only request
    IDs in state.
    """
    deduplicated = (
        requests.dropDuplicates(["request_id"])
        if requests.isStreaming
        else requests.distinct()
    )
    resolved = resolve_distance(normalize_requests(deduplicated), distances)
    model_inputs = (
        when(col("status") == OK, col(name)).alias(name) for name in REQUEST_FIELDS
    )
    return resolved.select(*ENVELOPE_COLUMNS, "status", "errors", *model_inputs)


def with_recorded_history(
    prepared_requests: DataFrame, flights: DataFrame, through_year: int
) -> DataFrame:
    """Replace the history features of prepared requests with the values used in training.

    Few callers know these values, and the default of 0 implies a carrier that is never on time.
    An unseen route, carrier or origin gets nulls, which scoring imputes the same way as training.
    """
    with_history = attach_history(
        prepared_requests.drop(*HISTORY_COLUMNS), through_year, flights
    )
    history_casts = {name: col(name).cast("double") for name in HISTORY_COLUMNS}
    return with_history.withColumns(history_casts).select(*prepared_requests.columns)


def _field_rules() -> Column:
    rules = [
        {"name": name.lower(), **field._asdict()}
        for name, field in REQUEST_FIELDS.items()
    ]
    schema = "array<struct<name: string, kind: string, required: boolean>>"
    return from_json(lit(json.dumps(rules)), schema)


def _field_error(field: Column, rule: Column) -> Column:
    """Return the field name if its raw text or parsed number fails validation, otherwise null."""
    text = parsing.strip(field["texts"])
    number = field["numbers"]
    is_integer = number.eqNullSafe(number.try_cast("int"))
    is_invalid = (
        when(number.isNotNull(), (rule["kind"] == "whole") & ~is_integer)
        .when(parsing.non_empty(text).isNull(), rule["required"])
        .when(rule["kind"] == "airport", ~text.rlike(_AIRPORT_CODE))
        .otherwise(rule["kind"] != "text")
    )
    return when(is_invalid, rule["name"])
