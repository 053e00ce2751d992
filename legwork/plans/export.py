"""Export stored reports as JSON with the exact fields and nesting that the dashboard expects."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    from_json,
    lit,
    parse_json,
    schema_of_variant,
    when,
)

from legwork.plans.publishing import IMPORTED_NAMES
from legwork.session import run_concurrently
from legwork.sources.documents import (
    LAYOUTS,
    DEFAULT_SECTION,
    as_json,
    read_entries,
    write_document,
)
from legwork.sources.store import ServingStore

TOTAL_MINUTES = "total_delay_minutes"

_TEMPORAL_METRICS = ("total_flights", "avg_arr_delay_min")
_PROPAGATION_METRICS = ("propagation_rate_pct", "avg_recovery_min")

# Fields exported for each named section. Other sections export all of their report's columns.
SECTION_FIELDS = {
    "by_month": ("bucket AS Month", *_TEMPORAL_METRICS, "on_time_rate_pct"),
    "by_weekday": ("bucket AS DayOfWeek", *_TEMPORAL_METRICS, "on_time_rate_pct"),
    "by_hour": ("bucket AS dep_hour", *_TEMPORAL_METRICS, "avg_dep_delay_min"),
    "causes": ("cause", "total_min", "share_pct"),
    "overall": ("delayed_flights", "ripple_flights", *_PROPAGATION_METRICS),
    "by_carrier": ("airline", "delayed_flights", *_PROPAGATION_METRICS),
}


def export_dashboard(store: ServingStore, folder: str) -> list[str]:
    """Write or overwrite ``NAME.json`` for each stored dashboard report and return the names."""
    report_names = [name for name in IMPORTED_NAMES if name in store.report_names()]
    tasks = (
        partial(_export_report, store.load_report(name), folder, name)
        for name in report_names
    )
    run_concurrently(store.spark, *tasks)
    return report_names


def read_exported_values(
    spark: SparkSession, folder: str, report_names: list[str]
) -> DataFrame:
    """Flatten the exports to one row per scalar, with a ``path`` of keys and 0-based indices."""
    entries = read_entries(spark, folder, report_names)
    section = col("section")
    position = col("position")
    object_paths = [
        f"{name}/{key}" for name, layout in LAYOUTS.items() for key in layout.objects
    ]
    in_array = (position > 0) & ~concat_ws("/", "name", section).isin(object_paths)
    fields = when(position > 0, from_json("entry", "map<string, variant>")).otherwise(
        create_map(section, parse_json("entry"))
    )
    values = entries.select("*", explode(fields).alias("member", "value"))
    path_parts = when((position > 0) & (section != DEFAULT_SECTION), section), when(
        in_array, position - 1
    )
    value = col("value")
    is_string = schema_of_variant("value") == "STRING"
    return values.select(
        col("name").alias("document"),
        concat_ws("/", *path_parts, "member").alias("path"),
        when(~is_string, value.cast("double")).alias("number_value"),
        when(is_string, value.cast("string")).alias("text_value"),
    )


def _export_report(report: DataFrame, folder: str, name: str) -> None:
    layout = LAYOUTS[name]
    ordered = report.orderBy("position")
    sections = {}
    if name == "attribution":
        total = coalesce(F.max(TOTAL_MINUTES), F.sum("total_min"), lit(0))
        sections[TOTAL_MINUTES] = report.agg(total.cast("string"))
    for section in layout.sections:
        rows = (
            ordered.filter(col("section") == section)
            if len(layout.sections) > 1
            else ordered
        )
        fields = SECTION_FIELDS.get(section, report.drop("name", "position").columns)
        sections[section] = as_json(rows.selectExpr(*fields))
    write_document(folder, name, sections, (*layout.objects, TOTAL_MINUTES))
