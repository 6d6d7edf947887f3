"""Read and write price CSVs: six preamble and header lines, then one 24-field rate per line.

Spark's CSV reader cannot skip a preamble or number lines, converts empty fields to nulls and
parses stray quotes permissively. A misparsed price is worse than a missing one, so lines are
read as text and validated against the format before being parsed with the declared schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    from_csv,
    from_json,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    split,
    to_json,
    transform,
    when,
)

from baseload import schemas
from baseload.sources.scratch import materialize, measured
from baseload.sources.stored import StoredTable

PREAMBLE_LINES = 6

# Lines are distributed across tasks in chunks of 2^10.
_CHUNK_BITS = 10

# A trailing CRLF either terminates the last line without changing it or adds an empty line.
_FILE_END = "\r\n"

_UPLOAD_PREFIX = "run-"

# A field is either double-quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'(?>"[^"]*(?>""[^"]*)*+"|[^",]*)'
_RECORD_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN},){{{len(schemas.PRICE_LIST) - 1}}}+{_FIELD_PATTERN}\z"
)


def split_lines(files: DataFrame) -> DataFrame:
    """Explode `csv_text` into `line_no` and `line` rows, skipping the header and empty lines."""
    lines = files.select(
        "*", posexplode(split("csv_text", r"\r?\n")).alias("index", "line")
    )
    numbered = lines.withColumn("line_no", col("index") + 1).drop("csv_text", "index")
    # One file can hold most of the data, so repartition before parsing to avoid skew.
    return _drop_header_and_empty_lines(numbered).repartition(
        "file_id", shiftright("line_no", _CHUNK_BITS)
    )


def read_lines(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read CSV files as `file`, `line_no` and `line` rows, skipping the header and empty lines.

    Large files are read in splits. A line's number is its position in its split plus the line count
    of the file's earlier splits. The scan is checkpointed so that both steps see the same splits.
    """
    text = spark.read.schema("value string").text(
        list(locations), lineSep="\n", recursiveFileLookup=True
    )
    scanned = materialize(
        text.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
    )
    # The scan packs the largest files into one task; joining on chunk rebalances them for parsing.
    chunk_keys = ["file", "split", "chunk"]
    lines = scanned.withColumn("chunk", shiftright("position", _CHUNK_BITS))
    chunk_stats = lines.groupBy(chunk_keys).agg(
        count("*").alias("lines"), F.max("position").alias("last")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split", "chunk")
    )
    offsets = chunk_stats.select(
        *chunk_keys, (last_line_no - col("last")).alias("shift")
    )
    line_no = (col("position") + col("shift")).cast("int").alias("line_no")
    numbered = lines.join(offsets.hint("shuffle_hash"), chunk_keys)
    return _drop_header_and_empty_lines(numbered.select("file", line_no, "line"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a `well_formed` flag for lines matching the record format, unless already present."""
    if "well_formed" in lines.columns:
        return lines
    return lines.withColumn("well_formed", col("line").rlike(_RECORD_PATTERN))


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines, replacing `line` with the 24 declared string columns."""
    line = col("line")
    # The CSV parser drops NUL and stops at U+FFFF; those rare lines use the slower regex parser.
    record = when(
        line.contains("\0") | line.contains("\uffff"), _parse_fields_with_regex(line)
    ).otherwise(from_csv(line, schemas.PRICE_LIST.toDDL(), {"escape": '"'}))
    fields = inline(when(col("well_formed"), array(record)))
    return (
        validate_lines(lines)
        .select("*", fields)
        .selectExpr(
            *(name for name in lines.columns if name not in ("line", "well_formed")),
            *(f"coalesce({name}, '') AS {name}" for name in schemas.PRICE_COLUMNS),
        )
    )


def filter_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines with the wrong number of fields or invalid quoting."""
    return validate_lines(lines).where("NOT well_formed").drop("well_formed")


def parse_price_files(files: DataFrame, term_type: str | None = None) -> DataFrame:
    """Parse the valid lines in `csv_text`, preserving the other input columns.

    If `term_type` is given, return only its rates and skip parsing lines that do not contain it.
    """
    lines = split_lines(files)
    if term_type is None:
        return parse_valid_lines(lines)
    candidates = lines.where(col("line").contains(term_type))
    return parse_valid_lines(candidates).where(col("termtype") == term_type)


def write_plain_files(files: DataFrame, folder: str) -> None:
    """Write each `csv_text` to its own file, like a raw download with no file ID or index."""
    writer = files.select("csv_text").write.option("maxRecordsPerFile", 1)
    writer.text(folder, lineSep=_FILE_END)


class PriceFolder:
    """A folder of published CSV files, with an index of their catalogs and publication times."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        index_schema = schemas.struct(schemas.EDITIONS, upload=schemas.STRING)
        self._index = StoredTable(spark, f"{location}/editions", index_schema)

    def editions(self) -> DataFrame:
        """Return one row per file with `file_id`, `catalog_name`, `published_at` and `upload`."""
        return self._index.read()

    def publish(self, files: DataFrame) -> None:
        """Write and index the `csv_text` of each file that has not been published yet."""
        upload_id = f"{_UPLOAD_PREFIX}{uuid4().hex}"
        new_files = files.join(self.editions(), "file_id", "left_anti")
        writer = new_files.select("file_id", "csv_text").repartition("file_id").write
        writer.partitionBy("file_id").text(
            f"{self.location}/csv/upload={upload_id}", lineSep=_FILE_END
        )
        self._index.append(new_files.withColumn("upload", lit(upload_id)))

    def lines(self, editions: DataFrame) -> DataFrame:
        """Read the given `editions` as `file_id`, `line_no` and `line` rows."""
        # Dynamic partition pruning only applies when joining to a small, filtered table.
        requested = measured(editions).where(col("upload").startswith(_UPLOAD_PREFIX))
        if requested.isEmpty():
            # An empty folder has no partition columns to join on.
            return requested.selectExpr("file_id", "0 AS line_no", "'' AS line")
        reader = self.spark.read.schema("csv_text string, upload string, file_id long")
        files = reader.text(f"{self.location}/csv", wholetext=True)
        matched_files = files.join(requested, ["upload", "file_id"], "left_semi")
        return split_lines(matched_files).select("file_id", "line_no", "line")


def _drop_header_and_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.where((col("line_no") > PREAMBLE_LINES) & (col("line") != ""))


def _parse_fields_with_regex(line: Column) -> Column:
    """Parse a well-formed line into a struct without using the CSV parser."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    values = transform(
        fields,
        lambda field: replace(
            regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"')
        ),
    )
    names = split(lit(",".join(schemas.PRICE_COLUMNS)), ",")
    return from_json(to_json(map_from_arrays(names, values)), schemas.PRICE_LIST)
