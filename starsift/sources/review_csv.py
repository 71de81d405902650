"""Read and write review exports as CSV files with a header."""

import csv
import logging
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    get,
    inline,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starsift import schemas
from starsift.frames import create_empty_df
from starsift.functions.csv import (
    can_continue_field,
    can_start_record,
    has_odd_quotes,
    is_complete_record,
    extract_raw_fields,
    count_delimiters,
    unquote_field,
)
from starsift.functions.numbers import parse_long
from starsift.operators.ordering import number_rows, with_running_totals
from starsift.session import checkpoint_dataframe
from starsift.sources.csv_ranges import read_records_by_range
from starsift.sources.folders import Folder, NumberedDirectories

log = logging.getLogger(__name__)

# Maps CSV header fields, in export order, to column names.
HEADER = {
    "Id": "review_id",
    "ProductId": "product_id",
    "UserId": "user_id",
    "ProfileName": "profile_name",
    "HelpfulVotes": "helpful_votes",
    "TotalVotes": "total_votes",
    "Score": "score",
    "Time": "review_time",
    "Summary": "summary",
    "Text": "review_text",
}
_REQUIRED = ("ProductId", "Score", "Time", "Text")

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files of this size are read fastest, with one task per file.
_RECORDS_PER_FILE = 500_000

# Block size, in lines, for computing running totals over a file with malformed quoting.
_BLOCK_LINES = 20_000

# File kinds: malformed quoting, too small to split, large with single-line records, large with multi-line records.
_DAMAGED = "damaged"
_SMALL = "small"
_LINES = "lines"
_SPANNING = "spanning"


def write_review_csv(reviews: DataFrame, output_path: str) -> None:
    """Export the reviews as CSV files, overwriting any previous export."""
    fields = [col(column).alias(name) for name, column in HEADER.items()]
    writer = reviews.select(*fields).write.mode("overwrite")
    writer.options(**_DIALECT, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        output_path
    )


def _normalize_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def _classify_files(spark: SparkSession, path: str) -> list[tuple[str, str, list[str]]]:
    """Group the files by header line and kind: ``_DAMAGED``, ``_SMALL``, ``_LINES`` or ``_SPANNING``.

    In a well-formed file, every line containing a quote either starts a record or continues a field,
    and the number of lines that open a quoted field equals the number that close one.
    """
    text = spark.read.text(path, lineSep="\n")
    line = col("value")
    position = struct(col("_metadata.file_block_start"), monotonically_increasing_id())
    num_ranges = col("_metadata.file_size") / col("_metadata.file_block_length")
    lines_df = text.withColumns(
        {"file": col("_metadata.file_path"), "place": position, "ranges": num_ranges}
    )
    is_odd = has_odd_quotes(line)
    can_start = can_start_record(line)
    can_continue = can_continue_field(line)
    is_header = line.contains("ProductId")
    file_stats_df = (
        lines_df.where(is_header | line.contains('"'))
        .groupBy("file")
        .agg(
            min_by(line, when(is_header, col("place"))).alias("header"),
            count_if(~can_start & ~can_continue).alias("broken"),
            count_if(is_odd).alias("odd"),
            count_if(is_odd & ~can_continue).alias("opening"),
            count_if(is_odd & ~can_start).alias("closing"),
            F.min("ranges").alias("ranges"),
        )
    )
    is_malformed = expr(
        "broken > 0 OR odd % 2 = 1 OR 2 * greatest(opening, closing) > odd"
    )
    kind = (
        when(is_malformed, _DAMAGED)
        .when(col("ranges") <= 2, _SMALL)
        .when(col("odd") == 0, _LINES)
    )
    grouped_files = file_stats_df.where("header IS NOT NULL").groupBy(
        "header", kind.otherwise(_SPANNING)
    )
    groups = grouped_files.agg(collect_list("file")).collect()
    classified_files = {_normalize_uri(file) for *_, files in groups for file in files}
    for file in set(map(_normalize_uri, text.inputFiles())) - classified_files:
        if Folder(spark, file).size():
            raise ValueError(f"{file} has no header with the fields {list(_REQUIRED)}")
    return [
        (header, kind, [_escape_glob(_normalize_uri(file)) for file in files])
        for header, kind, files in groups
    ]


def _select_review_columns(
    records_df: DataFrame,
    names: list[str],
    fields: list[Column],
    corrupt_record: Column,
) -> DataFrame:
    missing_fields = [name for name in _REQUIRED if name not in names]
    if missing_fields:
        raise ValueError(
            f"a review file lacks the fields {missing_fields}; its header is {names}"
        )
    fields_by_name = dict(zip(names, fields))
    columns = {
        column: fields_by_name.get(name, lit(None).cast("string"))
        for name, column in HEADER.items()
    }
    columns["review_id"] = coalesce(
        parse_long(columns["review_id"]), xxhash64(*map(fields_by_name.get, _REQUIRED))
    )
    return records_df.select(
        *(field.alias(name) for name, field in columns.items()),
        "file_name",
        corrupt_record.alias("malformed"),
    )


def _scan_well_formed_files(
    spark: SparkSession,
    files: list[str],
    header: str,
    names: list[str],
    multi_line: bool,
) -> DataFrame:
    """Scan files with Spark's CSV reader, which can split a file across tasks only if no record spans lines."""
    positional_names = [f"field{n}" for n in range(len(names))]
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in (*positional_names, "raw"))
    ).options(
        **_DIALECT,
        multiLine=multi_line,
        columnNameOfCorruptRecord="raw",
        unescapedQuoteHandling="RAISE_ERROR",
    )
    # Set the line separator explicitly; with auto-detection, Spark also rewrites line breaks inside fields.
    records_df = reader.csv(files, lineSep="\r\n" if header.endswith("\r") else "\n")
    return _select_review_columns(
        records_df.select("*", "_metadata.file_name"),
        names,
        list(map(col, positional_names)),
        col("raw"),
    )


def _add_line_numbers(text: DataFrame) -> DataFrame:
    """Return each ``csv_line`` of a text scan with its source file and a ``seq_no``, ordered by file path and position."""
    lines_df = text.select(
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place_in_task"),
        col("value").alias("csv_line"),
    )
    return number_rows(lines_df, [col("file_path"), col("block"), col("place_in_task")])


def _find_valid_line_ranges(lines_df: DataFrame, count: int) -> DataFrame:
    """Return the ``first`` and ``last`` line number of each correctly quoted line range with ``count`` fields.

    A range (``stretch``) runs from one line with an odd number of quotes to the next. Lines are validated
    individually, so an unclosed quote never causes text to be buffered, however far away the next quote is.
    """
    line = col("csv_line")
    is_odd = col("odd") == 1
    line_stats_df = lines_df.select(
        "seq_no",
        "file_path",
        has_odd_quotes(line).cast("int").alias("odd"),
        when(
            has_odd_quotes(line) & can_start_record(line), count_delimiters(line)
        ).alias("opening"),
        when(can_continue_field(line), count_delimiters(concat(lit('"'), line))).alias(
            "inside"
        ),
    )
    line_stats_df = with_running_totals(
        checkpoint_dataframe(line_stats_df),
        "seq_no",
        floor(col("seq_no") / _BLOCK_LINES),
        {"stretch": "odd"},
    )
    # An odd-quote line opens its own range and closes the previous one. `commas` is null where it is invalid in that role.
    opening_entry = struct("stretch", col("opening").alias("commas"))
    continuation_entry = struct(
        (col("stretch") - col("odd")).alias("stretch"), col("inside").alias("commas")
    )
    range_entries = when(is_odd, array(opening_entry, continuation_entry)).otherwise(
        array(continuation_entry)
    )
    ranges_df = (
        line_stats_df.select("seq_no", "file_path", "odd", inline(range_entries))
        .groupBy("stretch")
        .agg(
            F.min("seq_no").alias("first"),
            F.max("seq_no").alias("last"),
            (
                (F.sum("odd") == 2)
                & (F.count("commas") == F.count("*"))
                & (F.sum("commas") == count - 1)
                & (F.min("file_path") == F.max("file_path"))
            ).alias("sound"),
        )
    )
    return checkpoint_dataframe(ranges_df.where("sound").drop("sound"))


def _assemble_records(lines_df: DataFrame, count: int) -> DataFrame:
    """Assemble lines into ``raw`` records of ``count`` fields. Lines outside a valid multi-line record are emitted as is."""
    valid_ranges_df = _find_valid_line_ranges(lines_df, count).withColumn("one", lit(1))
    # Adjacent ranges share a line, so in a run of consecutive valid ranges only every other one is a record.
    ranked_df = with_running_totals(
        valid_ranges_df,
        "stretch",
        floor(col("stretch") / _BLOCK_LINES),
        {"rank": "one"},
    )
    runs_df = ranked_df.withColumn("chain", col("stretch") - col("rank"))
    run_starts_df = runs_df.groupBy("chain").agg(F.min("stretch").alias("head"))
    record_ranges_df = runs_df.join(run_starts_df, "chain").where(
        "(stretch - head) % 2 = 0"
    )
    line_to_record_df = record_ranges_df.select(
        "first", explode(sequence("first", "last")).alias("seq_no")
    )

    sorted_lines = sort_array(collect_list(struct("seq_no", "csv_line")))["csv_line"]
    keyed_lines_df = lines_df.join(line_to_record_df, "seq_no", "left").withColumn(
        "first", coalesce("first", "seq_no")
    )
    return (
        keyed_lines_df.groupBy("file_name", "first")
        .agg(array_join(sorted_lines, "\n").alias("raw"))
        .drop("first")
    )


def _read_raw_records(
    spark: SparkSession, files: list[str], kind: str, count: int, multi_line: bool
) -> DataFrame:
    if multi_line and kind == _SPANNING:
        return read_records_by_range(spark, files)
    text = spark.read.text(files, lineSep="\n")
    if multi_line:
        return _assemble_records(_add_line_numbers(text), count)
    return text.select("_metadata.file_name", col("value").alias("raw"))


def _parse_strictly(records_df: DataFrame, header: str, names: list[str]) -> DataFrame:
    """Parse each record independently, so that a malformed line cannot corrupt the records after it."""
    records_df = records_df.withColumn(
        "raw", regexp_replace("raw", r"\A\x{FEFF}|\r\z", "")
    )
    records_df = records_df.where(~col("raw").isin("", header.strip("\ufeff\r")))
    records_df = records_df.withColumn("fields", extract_raw_fields(col("raw")))
    fields = [unquote_field(get("fields", n)) for n in range(len(names))]
    return _select_review_columns(
        records_df,
        names,
        fields,
        when(~is_complete_record(col("raw"), col("fields"), len(names)), col("raw")),
    )


def scan_review_csv(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Return every review record with its ``file_name``. Corrupt records keep their raw text in ``malformed``.

    Fields are resolved from each file's own header, and both LF and CRLF line endings are supported. Empty
    fields are null. All fields remain strings except ``review_id``; a record without a numeric ``Id`` is keyed
    by a hash of its content. Only the product, score, time and text fields are required.

    With ``multi_line``, quoted fields may contain line breaks; without it, such records are malformed.
    Large files are split across tasks in both modes.
    """
    scans = [
        create_empty_df(spark, f"{schemas.REVIEWS}, file_name string, malformed string")
    ]
    for header, kind, files in _classify_files(spark, path):
        [names] = csv.reader([header.strip("\ufeff\r")])
        if multi_line and kind in (_SMALL, _LINES):
            scans.append(
                _scan_well_formed_files(spark, files, header, names, kind == _SMALL)
            )
        else:
            scans.append(
                _parse_strictly(
                    _read_raw_records(spark, files, kind, len(names), multi_line),
                    header,
                    names,
                )
            )
    return reduce(DataFrame.union, scans)


def quarantine_lines(lines_df: DataFrame, quarantine_path: str) -> int:
    """Write rows to a new ``delivery=N`` partition of the quarantine table and return the row count."""
    delivery_dirs = NumberedDirectories(
        Folder(lines_df.sparkSession, quarantine_path), "delivery"
    )
    folder = delivery_dirs[delivery_dirs.unused()]
    lines_df.write.parquet(folder.path)
    count = (
        lines_df.sparkSession.read.schema(lines_df.schema).parquet(folder.path).count()
    )
    if count:
        log.warning("%d malformed or unusable lines are in %s", count, folder.path)
    return count


def filter_valid_records(
    scanned_df: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Return the well-formed records. Malformed ones are quarantined eagerly or, without a path, raise on evaluation."""
    is_valid = col("malformed").isNull()
    if quarantine_path is None:
        error_message = format_string(
            "malformed record in %s: %s", "file_name", left("malformed", lit(200))
        )
        is_valid = when(is_valid, True).otherwise(
            raise_error(error_message).cast("boolean")
        )
    else:
        # Spark disallows selecting the corrupt record column without at least one parsed field.
        quarantine_lines(
            scanned_df.where(~is_valid).select("file_name", "review_id", "malformed"),
            quarantine_path,
        )
    return scanned_df.where(is_valid).drop("file_name", "malformed")


def read_review_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read valid reviews using ``scan_review_csv``. No record is dropped silently: see ``filter_valid_records``."""
    return filter_valid_records(
        scan_review_csv(spark, path, multi_line), quarantine_path
    )


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read the physical lines of a delivery's files, numbered by ``line_id`` in file path order."""
    numbered_df = _add_line_numbers(spark.read.text(path))
    return numbered_df.select(
        (col("seq_no") + 1).alias("line_id"), "file_name", "csv_line"
    )
