"""Validation job: check that the stored tables exist and summarise their contents."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from legwork.errors import MissingInputError, VerificationError
from legwork.operators.joins import union_all
from legwork.operators.quality import table_summary
from legwork.plans.layout import DATE_COLUMNS
from legwork.sources import tables

log = logging.getLogger(__name__)


def verify_tables(
    spark: SparkSession, processed: str, allow_empty: bool = False
) -> DataFrame:
    """Return one row per stored table with its row, column and month counts and date range.

    Column counts come from the data files themselves. Raises a ``VerificationError`` listing every
    table that is missing or has no data files. With ``allow_empty``, a table written with no rows
    is logged as an error and included in the result, but does not fail the job.
    """
    summaries, failures = [], []
    for name, date_column in DATE_COLUMNS.items():
        path = f"{processed}/{name}"
        try:
            table = tables.read_data_files(spark, path)
        except MissingInputError as error:
            log.error("%s", error)
            if not (allow_empty and tables.is_complete(spark, path)):
                failures.append(str(error))
                continue
            table = tables.read_partitioned(spark, path)
        summary = table_summary(table, date_column)
        summaries.append(summary.select(lit(name).alias("table_name"), "*"))
    if failures:
        raise VerificationError("; ".join(failures))
    return union_all(summaries)
