"""Read and write the JSON documents that the dashboard serves, one ``NAME.json`` per report.

A document is an object (the overview), an array of entries, or an object of named sections.
Once loaded, it is always represented as rows of ``name``, ``section``, ``position`` and
``entry`` (the entry's JSON string). Positions are 1-based. The value of a top-level key that is not
one of the report's sections is preserved as a single entry with position 0.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    explode,
    from_json,
    get,
    lit,
    ltrim,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    raise_error,
    regexp_replace,
    rtrim,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructType

from legwork.errors import MissingInputError
from legwork.functions.once import with_columns_no_inline
from legwork.operators.routes import route_distances
from legwork.sources.files import FileSlice, Storage, escape_glob
from legwork.sources.tables import create_small_dataframe
from legwork.workspace import materialize

ENTRY_SCHEMA = "name string, section string, position bigint, entry string"

# The section name used for documents that have no named sections.
DEFAULT_SECTION = "rows"

_SEPARATOR = ",\n"
_WHITE_SPACE = " \t\r\n"
_STANDARD_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_STRICT_JSON_OPTIONS = {"mode": "FAILFAST", **_STANDARD_JSON_OPTIONS}


@dataclass(frozen=True)
class ReportLayout:
    """The schema, sort order and sections of a report's document.

    Entries are sorted by ``sort_by`` and then by ``item``, their key column. ``volume`` is the
    column with an entry's total flights or minutes. The sections in ``objects`` store their single
    entry as an object instead of an array.
    """

    schema: str
    item: str | None = None
    volume: str | None = None
    sort_by: str | None = None
    descending: bool = False
    sections: tuple[str, ...] = (DEFAULT_SECTION,)
    objects: tuple[str, ...] = ()

    @property
    def is_array(self) -> bool:
        """Whether the document is a single, potentially large, array of entries."""
        return self.sections == (DEFAULT_SECTION,) and not self.objects

    @property
    def measures(self) -> list[str]:
        """The names of the measure columns (double or bigint)."""
        fields = StructType.fromDDL(self.schema)
        return [
            field.name
            for field in fields
            if isinstance(field.dataType, DoubleType | LongType)
        ]


LAYOUTS = {
    "overview": ReportLayout(
        "total_flights bigint, avg_arr_delay_min double, avg_dep_delay_min double,"
        " on_time_rate_pct double, cancellation_rate_pct double, diversion_rate_pct double",
        volume="total_flights",
        objects=(DEFAULT_SECTION,),
    ),
    "carriers": ReportLayout(
        "airline string, total_flights bigint, avg_arr_delay_min double, avg_dep_delay_min double,"
        " on_time_rate_pct double, avg_carrier_delay double, avg_weather_delay double,"
        " avg_nas_delay double, avg_security_delay double, avg_late_aircraft_delay double",
        item="airline",
        volume="total_flights",
        sort_by="on_time_rate_pct",
        descending=True,
    ),
    "airports": ReportLayout(
        "airport_code string, total_departures bigint, avg_dep_delay_min double,"
        " dep_delay_rate_pct double, avg_arr_delay_min double, arr_delay_rate_pct double,"
        " city string",
        item="airport_code",
        volume="total_departures",
        sort_by="avg_dep_delay_min",
        descending=True,
    ),
    "temporal": ReportLayout(
        "section string, bucket int, label string, total_flights bigint, avg_arr_delay_min double,"
        " avg_dep_delay_min double, on_time_rate_pct double, delay_band int",
        item="bucket",
        volume="total_flights",
        sort_by="bucket",
        sections=("by_month", "by_weekday", "by_hour"),
    ),
    "attribution": ReportLayout(
        "cause string, rank int, total_min bigint, share_pct double, total_delay_minutes bigint",
        item="cause",
        volume="total_min",
        sort_by="rank",
        sections=("causes",),
    ),
    "ripple": ReportLayout(
        "section string, airline string, delayed_flights bigint, ripple_flights bigint,"
        " propagation_rate_pct double, avg_recovery_min double",
        item="airline",
        volume="delayed_flights",
        sort_by="propagation_rate_pct",
        descending=True,
        sections=("overall", "by_carrier"),
        objects=("overall",),
    ),
    "routes": ReportLayout(
        "Origin string, Dest string, route string, total_flights bigint, avg_arr_delay_min double,"
        " avg_dep_delay_min double, on_time_rate_pct double, avg_distance_miles double",
        item="route",
        volume="total_flights",
        sort_by="total_flights",
        descending=True,
    ),
    "top_origins": ReportLayout(
        "rank int, Origin string, avg_arr_delay_min double",
        item="Origin",
        sort_by="rank",
    ),
}
REPORT_NAMES = tuple(LAYOUTS)


def document_path(folder: str, name: str) -> str:
    """Return the path of a report's document in a results folder."""
    return f"{folder}/{name}.json"


def write_report_json(report: DataFrame, folder: str, name: str) -> None:
    """Write or overwrite a report's document, with one entry per line and nulls preserved."""
    layout = LAYOUTS[name]
    is_multi_section = len(layout.sections) > 1
    report = materialize(report) if is_multi_section else report
    if layout.sort_by:
        sort_key = desc(layout.sort_by) if layout.descending else asc(layout.sort_by)
        report = report.orderBy(sort_key, layout.item, *report.columns)
    sections = {
        section: as_json(
            report.filter(col("section") == section) if is_multi_section else report
        )
        for section in layout.sections
    }
    write_document(folder, name, sections, layout.objects)


def as_json(df: DataFrame) -> DataFrame:
    """Serialise flat rows as JSON objects, escaping ``}`` in strings so readers can split on it."""
    serialised = to_json(struct("*"), {"ignoreNullFields": "false"})
    return df.select(regexp_replace(serialised, r"\}(?!\z)", r"\\u007d"))


def write_document(
    folder: str,
    name: str,
    sections: Mapping[str, DataFrame],
    object_sections: Collection[str] = (),
) -> None:
    """Write or overwrite a document from each section's sorted JSON strings.

    A section is an array unless it is listed in ``object_sections``. Executors write part files,
    which are then streamed into a single file, so the report is never held in memory.
    """
    storage = Storage(next(iter(sections.values())).sparkSession)
    with storage.staging(folder) as staging_dir:
        part_files = {}
        for section, json_df in sections.items():
            json_df.write.text(f"{staging_dir}/{section}", lineSep=_SEPARATOR)
            part_files[section] = storage.data_files(f"{staging_dir}/{section}")
        storage.assemble(
            document_path(folder, name), _pieces(part_files, object_sections)
        )


def list_existing_documents(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[str]:
    """Return the report names that have a document in the folder."""
    file_names = Storage(spark).names(folder)
    return [name for name in names if f"{name}.json" in file_names]


def read_entries(
    spark: SparkSession, folder: str, names: Sequence[str] = REPORT_NAMES
) -> DataFrame:
    """Read the entries of the named documents regardless of indentation; fail on malformed JSON.

    An array of flat objects is read in parallel. Any other document is read by a single task.
    """
    storage = Storage(spark)
    if empty := [
        name for name in names if not storage.size(document_path(folder, name))
    ]:
        raise MissingInputError(
            f"the documents {', '.join(empty)} in {folder} are empty files"
        )
    array_names = [name for name in names if LAYOUTS[name].is_array]
    entries, parsed = _split_arrays(spark, folder, array_names)
    return entries.unionByName(
        _parse_whole_documents(spark, folder, [n for n in names if n not in parsed])
    )


def parse_entries(entries: DataFrame, layout: ReportLayout) -> DataFrame:
    """Parse entries into ``name``, ``position`` and the report's typed columns."""
    parsed = entries.filter("position > 0").withColumn(
        "entry", from_json("entry", layout.schema)
    )
    return parsed.select("name", col("position").cast("int"), "entry.*")


def unpivot_entries(entries: DataFrame) -> DataFrame:
    """Unpivot entries from any reports into long format, with one row per entry and measure."""
    measures = create_map(
        *(
            lit(part)
            for name, layout in LAYOUTS.items()
            for part in (name, layout.measures)
        )
    )
    exploded = _with_json_fields(entries).withColumn(
        "measure", explode(measures[col("name")])
    )
    return exploded.select(
        col("name").alias("report"),
        "section",
        "position",
        coalesce(_layout_field("item"), lit("ALL")).alias("item"),
        "measure",
        col("members")[col("measure")].cast("double").alias("value"),
    )


def document_sizes(entries: DataFrame) -> DataFrame:
    """Return the entry count and total volume (flights or minutes) of each non-empty document."""
    volume = coalesce(F.sum(_layout_field("volume").cast("long")), lit(0))
    by_document = _with_json_fields(entries).groupBy("name")
    return by_document.agg(count("*").alias("entries"), volume.alias("volume"))


def read_route_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Read the distance lookup table for scoring from the routes document in a results folder."""
    path = document_path(folder, "routes")
    if not Storage(spark).exists(path):
        raise MissingInputError(
            f"the route distance lookup is unavailable: there is no {path}"
        )
    entries = read_entries(spark, folder, ["routes"])
    return route_distances(parse_entries(entries, LAYOUTS["routes"]))


def _split_arrays(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the entries and names of the documents that are valid arrays of flat objects.

    Documents are split on every closing brace. A document is valid if its first chunk is an opening
    bracket and an object, its last is a closing bracket, and all others are a comma and an object.
    """
    if not names:
        return create_small_dataframe(spark, [], ENTRY_SCHEMA), []
    marker, row_id = col("mark"), col("number")
    chunk = ltrim(col("value"), lit(_WHITE_SPACE))
    json_array = concat(lit("["), substr(chunk, lit(2)), lit("}]"))
    objects = from_json(json_array, "array<string>", _STANDARD_JSON_OPTIONS)
    chunks = _scan(spark, folder, names, lineSep="}")
    chunks = with_columns_no_inline(chunks, {"objects": objects}).select(
        "name",
        "offset",
        "file_size",
        octet_length("value").alias("size"),
        monotonically_increasing_id().alias("number"),
        when(array_size("objects") == 1, concat(chunk[0:1], lit("{}")))
        .otherwise(rtrim(chunk, lit(_WHITE_SPACE))[0:2])
        .alias("mark"),
        get("objects", 0).alias("entry"),
    )
    chunks = materialize(chunks)
    split_stats = chunks.groupBy("name", "offset", "file_size").agg(
        F.min(row_id).alias("first"),
        count("*").alias("pieces"),
        F.sum(col("size") + 1).alias("size"),
        count_if(marker == ",{}").alias("inner"),
        min_by(marker, row_id).alias("opening"),
        max_by(marker, row_id).alias("closing"),
    )
    valid_names, shifts = [], []
    for name, group in groupby(
        sorted(split_stats.collect()), key=lambda split: split.name
    ):
        splits, preceding_chunks = list(group), 0
        structure = (
            splits[0].opening,
            splits[-1].closing,
            sum(s.pieces - s.inner for s in splits),
        )
        # The size check detects an extra brace at the end of the file, which produces no chunk.
        if (
            structure == ("[{}", "]", 2)
            and sum(s.size for s in splits) == splits[0].file_size + 1
        ):
            valid_names.append(name)
            for split in splits:
                shifts.append((name, split.offset, preceding_chunks + 1 - split.first))
                preceding_chunks += split.pieces
    shifts_df = broadcast(
        create_small_dataframe(spark, shifts, "name string, offset long, shift long")
    )
    entries = chunks.filter(marker != "]").join(shifts_df, ["name", "offset"])
    columns = "name", lit(DEFAULT_SECTION), row_id + col("shift"), "entry"
    return (
        entries.select(*columns).toDF("name", "section", "position", "entry"),
        valid_names,
    )


def _parse_whole_documents(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    if not names:
        return create_small_dataframe(spark, [], ENTRY_SCHEMA)
    # Spark's parser stops after one value, so append a sentinel to detect trailing content.
    sentinel = uuid.uuid4().hex
    name = col("name")
    text = col("text")
    wrapped = concat(
        lit("["), ltrim(col("value"), lit("\ufeff")), lit(f',"{sentinel}"]')
    )
    values = from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    parse_error = raise_error(concat(lit("MALFORMED_RECORD in the document "), name))
    document = when(get(values, 1) == sentinel, values[0]).otherwise(parse_error)
    documents = with_columns_no_inline(
        _scan(spark, folder, names, wholetext=True), {"value": document}
    )

    sectioned = [
        report
        for report, layout in LAYOUTS.items()
        if layout.sections != (DEFAULT_SECTION,)
    ]
    section_map = when(
        name.isin(sectioned),
        from_json("value", "map<string, string>", _STRICT_JSON_OPTIONS),
    ).otherwise(create_map(lit(DEFAULT_SECTION), "value"))
    sections = documents.select(
        name, "value", explode(section_map).alias("section", "text")
    )

    known_keys = [
        f"{report}/{section}"
        for report in names
        for section in LAYOUTS[report].sections
    ]
    is_known = concat_ws("/", name, "section").isin(known_keys)
    as_array = when(text.startswith("{"), concat(lit("["), text, lit("]"))).otherwise(
        text
    )
    unknown_value = to_json(from_json("value", "map<string, variant>")[col("section")])
    section_entries = from_json(as_array, "array<string>", _STRICT_JSON_OPTIONS)
    entry_array = when(is_known, section_entries).otherwise(array(unknown_value))
    entries = sections.select(
        name, "section", posexplode(entry_array).alias("index", "entry")
    )
    position = (col("index") + is_known.cast("long")).alias("position")
    return entries.select(name, "section", position, "entry")


def _scan(
    spark: SparkSession, folder: str, names: Sequence[str], **options
) -> DataFrame:
    paths = [escape_glob(document_path(folder, name)) for name in names]
    return spark.read.text(paths, **options).select(
        substring_index(col("_metadata.file_name"), ".", 1).alias("name"),
        col("_metadata.file_block_start").alias("offset"),
        "_metadata.file_size",
        "value",
    )


def _pieces(
    part_files: dict[str, list[FileSlice]], object_sections: Collection[str]
) -> Iterator[str | FileSlice]:
    has_named_sections = DEFAULT_SECTION not in part_files
    for i, (section, files) in enumerate(part_files.items()):
        if has_named_sections:
            yield f"{',' if i else '{'}\n{json.dumps(section)}: "
        prefix, suffix = ("", "") if section in object_sections else ("[\n", "\n]")
        yield prefix
        yield from files[:-1]
        yield from (
            FileSlice(path, length - len(_SEPARATOR)) for path, length in files[-1:]
        )
        yield suffix
    yield "\n}\n" if has_named_sections else "\n"


def _with_json_fields(entries: DataFrame) -> DataFrame:
    fields = from_json("entry", "map<string, string>")
    return entries.filter("position > 0").withColumn("members", fields)


def _layout_field(attribute: str) -> Column:
    """Return the entry field that the report's layout specifies as ``item`` or ``volume``."""
    field_names = {name: getattr(layout, attribute) for name, layout in LAYOUTS.items()}
    field_by_report = create_map(
        *(lit(part) for pair in field_names.items() for part in pair)
    )
    return col("members")[field_by_report[col("name")]]
