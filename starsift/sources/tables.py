"""Read and write tables with explicit schemas, in Parquet or another Spark file format."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from starsift import schemas
from starsift.frames import conform_to_schema, create_empty_df, repartition_if_needed
from starsift.sources.folders import Folder

_BATCH_BYTES_PER_CORE = 128 * 2**20

# By default, the file source silently skips files more than a week older than the newest file.
_UNLIMITED_MAX_FILE_AGE = "36500d"

# Per-format options that make data round-trip losslessly, or fail instead of being silently altered.
_LOSSLESS_OPTIONS = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "mode": "FAILFAST"}
}


@dataclass(frozen=True)
class TableFormat:
    """A Spark file format, such as ``orc`` or ``json``, with its reader and writer options."""

    name: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def applied(self, reader_or_writer):
        return reader_or_writer.format(self.name).options(
            **{**_LOSSLESS_OPTIONS.get(self.name, {}), **self.options}
        )

    def reader(self, spark: SparkSession, schema: str) -> DataFrameReader:
        return self.applied(spark.read.schema(schema))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return self.applied(df.write)


PARQUET = TableFormat()


def read_table(
    spark: SparkSession,
    path: str,
    schema: str,
    missing_ok: bool = False,
    table_format: TableFormat = PARQUET,
) -> DataFrame:
    """Read a table with the given schema. With ``missing_ok``, a missing table is read as empty."""
    if missing_ok and not Folder(spark, path).exists():
        return create_empty_df(spark, schema)
    return conform_to_schema(table_format.reader(spark, schema).load(path), schema)


def read_folders(
    spark: SparkSession,
    folders: Sequence[Folder],
    schema: str,
    table_format: TableFormat = PARQUET,
) -> DataFrame:
    """Read zero or more directories into a single DataFrame."""
    if not folders:
        return create_empty_df(spark, schema)
    return table_format.reader(spark, schema).load([folder.path for folder in folders])


def replace_table(
    df: DataFrame,
    path: str,
    schema: str | None = None,
    table_format: TableFormat = PARQUET,
) -> DataFrame:
    """Overwrite the table with ``df`` and return a DataFrame that reads the written data."""
    output_df = conform_to_schema(df, schema) if schema else df
    table_format.writer(output_df).mode("overwrite").save(path)
    return table_format.reader(df.sparkSession, output_df.schema).load(path)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str | TableFormat,
    schema: str,
    files_per_batch: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream a directory or a single file, oldest file first, including late-arriving files.

    A backlog is processed in micro-batches of about one task per core, unless ``files_per_batch`` is set.

    If ``archive_dir`` is set, the files of each completed batch are moved there unchanged, under their
    full paths, when the next batch starts. This keeps the per-batch source listing small. The archive
    must be outside ``path`` and on the same file system. With archiving, only one stream may read
    ``path``, and file names must never be reused.
    """
    table_format = (
        TableFormat(file_format) if isinstance(file_format, str) else file_format
    )
    reader = table_format.applied(spark.readStream.schema(schema))
    reader = reader.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_MAX_FILE_AGE
    )
    if archive_dir is not None:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive_dir)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so match the file with a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.load(path)


def table_path(data_dir: str, name: str, table_format: TableFormat = PARQUET) -> str:
    """Return the path of a ``schemas.TABLES`` table under ``data_dir``."""
    return f"{data_dir}/{name}.{table_format.name}"


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def open_texts(spark: SparkSession, data_dir: str, name: str = "reviews") -> DataFrame:
    """Read a table for text processing, repartitioning by its leading ID column if needed to use all cores."""
    df = open_table(spark, data_dir, name)
    return repartition_if_needed(df, df.columns[0])


def open_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` as a stream."""
    return stream_files(
        spark, table_path(data_dir, name), PARQUET, schemas.TABLES[name]
    )
