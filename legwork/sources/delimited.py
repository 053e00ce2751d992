"""Read CSV files as string columns, resolved by name against each file's own header.

Spark applies the first file's header to every file in a scan, so a file with reordered columns
would silently swap values. Fields are therefore read by position, and the requested columns are
then selected using their positions in that file's header. A file produces the same rows regardless
of which other files are read with it.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    btrim,
    col,
    collect_set,
    concat,
    explode,
    from_csv,
    get,
    lit,
    ltrim,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from legwork import schemas
from legwork.errors import MissingColumnsError, MissingInputError
from legwork.functions.once import with_columns_no_inline
from legwork.functions.parsing import non_empty
from legwork.operators.joins import broadcast_if_small
from legwork.sources import task_io
from legwork.sources.files import list_files, escape_glob
from legwork.workspace import materialize

log = logging.getLogger(__name__)

WEATHER_COMMENT = "#"

_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_HEADER_SCHEMA = "path string, uri string, positions array<int>"
_BYTE_ORDER_MARK = "\ufeff"


def text_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``uri`` and name (``source_file``) of each CSV file at or under a path."""
    uri = col("_metadata.file_path")
    name = substring_index("path", "/", -1)
    files = list_files(spark, path, "*.csv")
    return files.select("path", uri.alias("uri"), name.alias("source_file"))


def read_csv_files(
    files: DataFrame,
    columns: Sequence[str],
    required: Sequence[str] = (),
    comment: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read the given columns from all listed files as untrimmed strings.

    Empty fields and missing columns are null. Raises an error if a file is missing a ``required``
    column. The header is a file's first line that is neither blank nor a comment.
    ``multi_line`` allows line breaks within quoted fields, at the cost of reading each file in a
    single task. Without it, lines with an unclosed quote are counted and logged.
    """
    spark = files.sparkSession
    locate = partial(task_io.locate_columns, columns=columns, comment=comment)
    headers = materialize(
        files.select("path", "uri").mapInArrow(locate, _HEADER_SCHEMA).dropna()
    )
    # Collects one path per file, no more than the listing Spark keeps for any file scan.
    if not (
        paths := [escape_glob(row.path) for row in headers.select("path").collect()]
    ):
        raise MissingInputError("none of the CSV files has a header")
    positions = _find_column_positions(headers, "path", columns, required)
    if not multi_line:
        _warn_unclosed_quotes(spark, paths, comment)

    names = [f"field_{i}" for i in range(max(positions, default=0) + 1)]
    raw_df = spark.read.csv(
        paths,
        text_schema(names),
        header=True,
        escape='"',
        comment=comment,
        multiLine=multi_line,
    )
    fields = array(
        *(name if i in positions else lit(None) for i, name in enumerate(names))
    )
    records = with_columns_no_inline(
        raw_df, {"uri": col("_metadata.file_path"), "fields": fields}
    )
    joined = records.join(broadcast_if_small(headers.drop("path")), "uri")
    projection = (
        non_empty(get("fields", col("positions")[i])) for i in range(len(columns))
    )
    return joined.select(*projection).toDF(*columns)


def read_flight_csv(files: DataFrame, multi_line: bool = False) -> DataFrame:
    """Read the 23 source columns from the listed monthly flight files."""
    columns = schemas.FLIGHT_COLUMNS
    required = schemas.REQUIRED_FLIGHT_COLUMNS
    return read_csv_files(files, columns, required, multi_line=multi_line)


def read_weather_csv(files: DataFrame, multi_line: bool = False) -> DataFrame:
    """Read the ten source columns from the listed weather files, skipping comment lines."""
    columns = schemas.WEATHER_COLUMNS
    required = schemas.REQUIRED_WEATHER_COLUMNS
    return read_csv_files(files, columns, required, WEATHER_COMMENT, multi_line)


def parse_weather_files(files: DataFrame) -> DataFrame:
    """Parse weather files, given as ``file_name`` and full ``body`` text, into rows."""
    if files.isEmpty():
        raise MissingInputError("there are no weather files")
    text = ltrim(col("body"), lit(_BYTE_ORDER_MARK))
    csv_lines = F.filter(
        split_lines(text), lambda line: ~line.startswith(WEATHER_COMMENT)
    )
    with_header = files.select("file_name", csv_lines.alias("lines")).select(
        "file_name",
        get("lines", 0).alias("header"),
        F.slice("lines", 2, size("lines")).alias("lines"),
    )
    columns = schemas.WEATHER_COLUMNS
    width = inspect_headers(with_header, "file_name", columns)
    # Rebalance the lines before parsing so that a large file is spread across tasks.
    lines = explode_lines(with_header, "file_name", columns).hint("rebalance")
    return parse_lines(lines, "file_name", columns, width)


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings and drop empty lines."""
    normalised = replace(text, lit("\r\n"), lit("\n"))
    return array_remove(split(normalised, "\n"), "")


def inspect_headers(files: DataFrame, file_col: str, columns: Sequence[str]) -> int:
    """Log missing columns, and return the number of leading fields that covers those present."""
    headers = _with_positions(files.select(file_col, "header").dropna(), columns)
    return max(_find_column_positions(headers, file_col, columns), default=0) + 1


def explode_lines(
    blocks: DataFrame, file_col: str, columns: Sequence[str]
) -> DataFrame:
    """Explode ``lines`` into rows, each with the ``positions`` of the columns in its ``header``."""
    with_positions = _with_positions(blocks, columns)
    return with_positions.select(file_col, "positions", explode("lines").alias("line"))


def parse_lines(
    lines: DataFrame, file_col: str, columns: Sequence[str], width: int
) -> DataFrame:
    """Extract the columns from the first ``width`` fields of each line; empty fields are null."""
    schema = text_schema([f"field_{i}" for i in range(width)]).toDDL()
    parsed = with_columns_no_inline(
        lines, {"fields": from_csv("line", schema, {"escape": '"'})}
    )
    indexed = with_columns_no_inline(parsed, {"fields": array("fields.*")})
    selected_fields = transform("positions", lambda pos: non_empty(get("fields", pos)))
    values = indexed.select(file_col, selected_fields.alias("values"))
    return values.select(
        file_col, *(get("values", i).alias(c) for i, c in enumerate(columns))
    )


def _find_column_positions(
    files: DataFrame,
    file_col: str,
    columns: Sequence[str],
    required: Sequence[str] = (),
) -> set[int]:
    """Return the columns' positions across all files. Log missing columns, or raise if required."""
    exploded = files.select(file_col, posexplode("positions").alias("column", "at"))
    missing = when(col("at") < 0, col(file_col))
    summary = exploded.groupBy("column").agg(
        F.count(missing), F.min(missing), collect_set("at")
    )
    used_positions = set()
    for column_index, count, example, positions in sorted(summary.collect()):
        name = columns[column_index]
        if count and name in required:
            raise MissingColumnsError(
                f"{count} file(s), such as {example}, lack the column {name}"
            )
        if count:
            log.warning(
                "%d file(s) lack the column %s, such as %s", count, name, example
            )
        used_positions.update(positions)
    return used_positions - {-1}


def _warn_unclosed_quotes(
    spark: SparkSession, paths: list[str], comment: str | None
) -> None:
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    is_data = ~line.startswith(comment) if comment else lit(True)
    malformed_lines = spark.read.text(paths).filter(is_data & (quote_count % 2 == 1))
    count, example = malformed_lines.agg(
        F.count("*"), F.min("_metadata.file_path")
    ).first()
    if count:
        log.warning(
            "%d line(s), such as one in %s, have an unclosed quote; if fields hold line breaks,"
            " read the files with multi_line",
            count,
            example,
        )


def _with_positions(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each column's zero-based position in the ``header``, or -1 if it is missing."""
    fields = regexp_extract_all(concat("header", lit(",")), lit(_FIELD_PATTERN), 1)
    unquoted = transform(fields, lambda field: btrim(field, lit('"')))
    positions = transform(
        lit(list(columns)), lambda name: array_position("names", name) - 1
    )
    with_names = with_columns_no_inline(files, {"names": unquoted})
    return with_names.withColumn("positions", positions.cast("array<int>")).drop(
        "names"
    )
