"""Analysis job: write the report documents and upsert or seed them into the serving store."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import reports
from legwork.plans.features import read_features
from legwork.plans.training import read_evaluation_document
from legwork.session import run_concurrently
from legwork.sources import documents
from legwork.sources.store import ServingStore

log = logging.getLogger(__name__)

REPORTS = {
    "overview": reports.overview,
    "carriers": reports.carrier_report,
    "airports": reports.airport_report,
    "temporal": reports.temporal_profile,
    "attribution": reports.cause_attribution,
    "ripple": reports.propagation_report,
    "routes": reports.route_report,
    "top_origins": reports.top_delayed_origins,
}

# Reports that an import upserts into the store; seeding loads all eight.
IMPORTED_NAMES = (
    "overview",
    "carriers",
    "airports",
    "temporal",
    "attribution",
    "ripple",
    "routes",
)

REPLACED = "replaced"
INSERTED = "inserted"
SKIPPED = "skipped"


def publish_reports(spark: SparkSession, processed: str, results_dir: str) -> DataFrame:
    """Write all reports from the stored feature table, then read back and return their entries."""
    write_reports(read_features(spark, processed), results_dir)
    return documents.read_entries(spark, results_dir)


def write_reports(
    flights: DataFrame, results_dir: str, names: Sequence[str] = tuple(REPORTS)
) -> None:
    """Write or overwrite the named reports from clean flights or the feature table."""

    def write_report(name: str) -> None:
        documents.write_report_json(REPORTS[name](flights), results_dir, name)

    run_concurrently(
        flights.sparkSession, *(partial(write_report, name) for name in names)
    )
    log.info("wrote %s to %s", ", ".join(names), results_dir)


def upsert_reports(
    store: ServingStore, results_dir: str, updated_at: datetime | None = None
) -> dict[str, str]:
    """Upsert reports into the store and return each one's action: replaced, inserted or skipped.

    A document fully replaces the stored version. Reports without a file are left unchanged.
    """
    stored_names = store.report_names()
    incoming_names = documents.list_existing_documents(
        store.spark, results_dir, IMPORTED_NAMES
    )
    store.put_reports(
        documents.read_entries(store.spark, results_dir, incoming_names),
        incoming_names,
        updated_at,
    )
    actions = dict.fromkeys(IMPORTED_NAMES, SKIPPED)
    actions |= {
        name: REPLACED if name in stored_names else INSERTED for name in incoming_names
    }
    log.info("imported from %s: %s", results_dir, actions)
    return actions


def seed_store(store: ServingStore, results_dir: str) -> list[str]:
    """Seed an empty store from a results directory and return the names of the loaded reports.

    Reports and model metrics are each seeded only if the store has none, so this is idempotent
    and safe to run on every service startup.
    """
    seeded_names = []
    if not store.report_names():
        seeded_names = documents.list_existing_documents(
            store.spark, results_dir, documents.REPORT_NAMES
        )
    if seeded_names:
        store.put_reports(
            documents.read_entries(store.spark, results_dir, seeded_names), seeded_names
        )
    if store.metrics.is_empty():
        metrics = read_evaluation_document(store.spark, results_dir)
        if not metrics.isEmpty():
            store.put_metrics(metrics)
    log.info("seeded from %s: %s", results_dir, ", ".join(seeded_names) or "no reports")
    return seeded_names
