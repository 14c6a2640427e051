"""CSV extracts: ``<folder>/<table>.csv``, each a single file or a folder of files.

Every file is UTF-8 and starts with a header. Fields map to columns by position, an empty field is
null, and quotes inside a quoted field are escaped by doubling.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from laneledger.functions.columns import any_of
from laneledger.functions.csv_fields import field_text, parse_value, split_fields
from laneledger.sources.files import SharedPath
from laneledger.sources.schema import Table
from laneledger.sources.scratch import materialize

# Holds the raw text of a record that doesn't match the declared schema, and is null otherwise.
CORRUPT_RECORD_COLUMN = "_unreadable"

SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
OPTIONAL_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

# Marker file written to an extract's folder when any field contains a line break.
_MULTILINE_MARKER = "_LINE_BREAKS"

_ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Makes the CSV reader skip headers and blank lines without splitting lines into fields.
_RAW_LINE_OPTIONS = {"sep": "\x1f\x1e\x1f", "quote": "\uffff"}


def get_extract_path(folder: str, table: Table) -> str:
    """Return the path of the table's extract under ``folder``."""
    return f"{folder}/{table.file_name}"


def read_extract(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read an extract with strict schema enforcement, adding ``CORRUPT_RECORD_COLUMN``.

    By default each line is a record, so files are splittable across tasks and an unclosed quote
    marks its line as corrupt. With ``multiline``, or if ``write_extract`` wrote the multiline
    marker, fields may span several lines; each file is then read by a single task.
    """
    raw_fields = {
        field: field_text("fields", index) for index, field in enumerate(schema)
    }
    values = [
        parse_value(raw, f.dataType, True).alias(f.name)
        for f, raw in raw_fields.items()
    ]
    field_count_mismatch = ~F.array_size("fields").eqNullSafe(len(schema))
    parse_failed = any_of(
        F.isnotnull(raw) & F.isnull(f.name) for f, raw in raw_fields.items()
    )
    corrupt_record = F.when(
        field_count_mismatch | parse_failed, F.col("line_text")
    ).alias(CORRUPT_RECORD_COLUMN)
    # Single-element generators stop Spark from re-evaluating the parsing for every reference.
    return (
        _read_raw_records(spark, path, len(schema), multiline)
        .withColumn("fields", F.explode(F.array(split_fields(F.col("line_text")))))
        .select("*", F.inline(F.array(F.struct(*values))))
        .select(*schema.names, corrupt_record)
    )


def read_numbered_lines(
    spark: SparkSession, path: str, table: Table, multiline: bool = False
) -> DataFrame:
    """Read an extract's non-blank lines with their ``line_id``, ``file`` and ``line_no``.

    The header is line 1. In multiline mode, records are numbered instead of physical lines.
    """
    if multiline := multiline or _has_multiline_marker(spark, path):
        lines = _read_raw_records(spark, path, len(table.fields), True)
    else:
        lines = spark.read.text(path).select(
            F.col("value").alias("line_text"), *_file_metadata_columns()
        )
    # IDs are consecutive within each file block, so cumulative block counts give the line numbers.
    lines = materialize(lines.withColumn("line_id", F.monotonically_increasing_id()))
    blocks = lines.groupBy("file", "block").agg(
        F.max("line_id").alias("last"), F.count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block")
    ) + int(multiline)
    offsets = blocks.select(
        "file", "block", (last_line_no - F.col("last")).alias("shift")
    )
    line_no = (F.col("line_id") + F.col("shift")).alias("line_no")
    non_blank = lines.filter(F.trim("line_text") != "")
    return non_blank.join(offsets, ["file", "block"]).select(
        "line_id", "file", line_no, "line_text"
    )


def write_extract(
    df: DataFrame,
    path: str,
    time_format: str = SECONDS_FORMAT,
    compression: str | None = None,
) -> None:
    """Write a DataFrame as an extract at a new path, in files small enough for one task to read.

    ``read_extract`` infers the ``compression`` codec, such as "gzip", from the file extension.
    """
    string_columns = [
        F.col(f.name) for f in df.schema if isinstance(f.dataType, StringType)
    ]
    has_line_break = any_of(
        column.contains(char) for column in string_columns for char in "\r\n"
    )
    observation = Observation()
    writer = df.observe(observation, F.count_if(has_line_break).alias("rows")).write
    writer.options(**_CSV_OPTIONS, timestampNTZFormat=time_format, emptyValue="")
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        path, compression=compression
    )
    if observation.get["rows"]:
        SharedPath(df.sparkSession, f"{path}/{_MULTILINE_MARKER}").create_text("")


def _has_multiline_marker(spark: SparkSession, path: str) -> bool:
    return SharedPath(spark, f"{path}/{_MULTILINE_MARKER}").exists()


def _file_metadata_columns() -> list[Column]:
    file_path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    return [file_path.alias("file"), block_start.alias("block")]


def _read_raw_records(
    spark: SparkSession, path: str, num_fields: int, multiline: bool
) -> DataFrame:
    """Read each record as ``line_text``, with its source ``file`` and ``block``."""
    multiline = multiline or _has_multiline_marker(spark, path)
    names = [f"field_{index}" for index in range(num_fields if multiline else 1)]
    schema = StructType(
        [StructField(name, StringType()) for name in (*names, CORRUPT_RECORD_COLUMN)]
    )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    )
    if multiline:
        df = reader.csv(path, multiLine=True)
        escaped = (
            F.replace(F.nvl(name, F.lit("")), F.lit('"'), F.lit('""')) for name in names
        )
        record = F.format_string('"%s"', F.concat_ws('","', *escaped))
    else:
        df = reader.options(**_RAW_LINE_OPTIONS).csv(path)
        record = F.col(*names)
    return df.select(
        F.coalesce(CORRUPT_RECORD_COLUMN, record).alias("line_text"),
        *_file_metadata_columns(),
    )
