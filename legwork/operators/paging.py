"""Sort and paginate reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, floor

from legwork.operators.ordering import number_rows


def page_report(
    report: DataFrame,
    sort_column: str,
    key_columns: Sequence[str],
    descending: bool = True,
    size: int = 20,
    page: int | None = None,
) -> DataFrame:
    """Add 1-based ``position``, ``page`` and ``row_on_page`` columns; return one page or all pages.

    Rows are sorted by ``sort_column``. The report's ``key_columns`` break ties, so that each row
    appears on exactly one page.
    """
    if size < 1:
        raise ValueError(f"a page must hold at least one row, not {size}")
    primary_sort = (
        desc_nulls_last(sort_column) if descending else asc_nulls_last(sort_column)
    )
    row_offset = col("position") - 1
    paginated = number_rows(report, [primary_sort, *key_columns]).withColumns(
        {
            "page": floor(row_offset / size) + 1,
            "row_on_page": (row_offset % size + 1).cast("int"),
        }
    )
    return paginated if page is None else paginated.filter(col("page") == page)
