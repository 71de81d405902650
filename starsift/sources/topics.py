"""Topics of unkeyed messages, backed by Kafka or by files.

Every topic is written from a DataFrame with a ``payload`` column, and read as ``schemas.TOPIC`` plus a
``message_partition`` column. Message order is only guaranteed within a ``message_partition``.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, pmod

from starsift import schemas
from starsift.frames import conform_to_schema, create_empty_df
from starsift.sources.folders import Folder, drafted
from starsift.sources.tables import PARQUET, TableFormat, read_table, stream_files

# Scoring is expensive per byte, so use small row groups that let archive files be split across many tasks.
_ARCHIVE_ROW_GROUP_BYTES = 4 * 2**20


def _sort_if_ordered(messages: DataFrame, order: str | None) -> DataFrame:
    return messages if order is None else messages.sortWithinPartitions(order)


class Topic(ABC):
    """An append-only message log that can be read from the beginning."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the messages currently in the topic."""

    @abstractmethod
    def stream(self, archive_dir: str | None = None) -> DataFrame:
        """Stream the topic from its earliest message, moving consumed files to ``archive_dir`` if set."""

    @abstractmethod
    def publish(
        self, messages: DataFrame, order: str | None = None, once_as: str | None = None
    ) -> None:
        """Append the messages, blocking until all are written.

        Messages are sorted ascending by the ``order`` column within each file or topic partition.
        ``once_as`` is an idempotency key: ``FolderTopic`` skips a repeated write with the same key.
        """


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by a directory of text files, with one message per line.

    Messages have no offsets. Arrival order is given by ``sent_at`` (the file modification time), then
    ``message_partition`` (the file split), then row order.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        if not Folder(self.spark, self.path).exists():
            return create_empty_df(
                self.spark, f"{schemas.TOPIC}, message_partition string"
            )
        return self._messages(self.spark.read.text(self.path, recursiveFileLookup=True))

    def stream(self, archive_dir: str | None = None) -> DataFrame:
        Folder(self.spark, self.path).create()
        return self._messages(
            stream_files(
                self.spark,
                self.path,
                "text",
                "value string",
                self.files_per_batch,
                archive_dir,
            )
        )

    def publish(
        self, messages: DataFrame, order: str | None = None, once_as: str | None = None
    ) -> None:
        writer = (
            _sort_if_ordered(messages, order)
            .select(col("payload").cast("string"))
            .write
        )
        if once_as is None:
            writer.mode("append").text(self.path)
            return
        delivery_dir = Folder(self.spark, self.path) / once_as
        if not delivery_dir.is_marked():
            with drafted(delivery_dir) as staging:
                writer.mode("overwrite").text(staging.folder.path)
                staging.publish()

    @staticmethod
    def _messages(lines: DataFrame) -> DataFrame:
        return lines.select(
            lit(None).cast("long").alias("message_offset"),
            col("_metadata.file_modification_time").alias("sent_at"),
            col("value").cast("binary").alias("payload"),
            format_string(
                "%s@%019d", "_metadata.file_path", "_metadata.file_block_start"
            ).alias("message_partition"),
        )


@dataclass(frozen=True)
class ArchivedTopic(Topic):
    """A topic archived as a table. Published messages must already have offsets and timestamps."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    table_format: TableFormat = PARQUET

    def read(self) -> DataFrame:
        return self._messages(
            read_table(
                self.spark, self.path, schemas.TOPIC, table_format=self.table_format
            )
        )

    def stream(self, archive_dir: str | None = None) -> DataFrame:
        return self._messages(
            stream_files(
                self.spark,
                self.path,
                self.table_format,
                schemas.TOPIC,
                self.files_per_batch,
                archive_dir,
            )
        )

    def publish(
        self, messages: DataFrame, order: str | None = None, once_as: str | None = None
    ) -> None:
        writer = self.table_format.writer(
            conform_to_schema(_sort_if_ordered(messages, order), schemas.TOPIC)
        )
        writer.option("parquet.block.size", _ARCHIVE_ROW_GROUP_BYTES).mode(
            "append"
        ).save(self.path)

    @staticmethod
    def _messages(df: DataFrame) -> DataFrame:
        return df.withColumn("message_partition", lit("0"))


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    ``options`` are passed to the connector. Ordered publishing requires ``partitions``, the topic's
    partition count.
    """

    spark: SparkSession
    servers: str
    name: str
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    messages_per_batch: int = 10_000_000

    def read(self) -> DataFrame:
        return self.messages(self._load(self.spark.read))

    def stream(self, archive_dir: str | None = None) -> DataFrame:
        if archive_dir is not None:
            raise ValueError(
                "a Kafka topic is kept small by its own retention, and takes no archive"
            )
        reader = self.spark.readStream.option(
            "maxOffsetsPerTrigger", self.messages_per_batch
        )
        return self.messages(self._load(reader))

    def publish(
        self, messages: DataFrame, order: str | None = None, once_as: str | None = None
    ) -> None:
        writer = (
            self.records(messages, order).write.format("kafka").options(**self.options)
        )
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def records(self, messages: DataFrame, order: str | None = None) -> DataFrame:
        """Convert messages to Kafka records. To preserve ``order``, a single task writes each partition."""
        value = col("payload").alias("value")
        if order is None:
            return messages.select(value)
        if self.partitions is None:
            raise ValueError(
                f"to publish in order, say how many partitions {self.name} has: ?partitions=N"
            )
        assigned_df = messages.withColumn(
            "partition", pmod(order, lit(self.partitions)).cast("int")
        )
        return _sort_if_ordered(
            assigned_df.repartitionById(self.partitions, "partition"), order
        ).select(value, "partition")

    @staticmethod
    def messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. Offsets are only unique within a partition."""
        return records.select(
            col("offset").alias("message_offset"),
            col("timestamp").alias("sent_at"),
            col("value").alias("payload"),
            col("partition").cast("string").alias("message_partition"),
        )

    def _load(self, reader) -> DataFrame:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": self.spark.sparkContext.defaultParallelism,
        }
        return reader.format("kafka").options(**{**defaults, **self.options}).load()


def open_topic(spark: SparkSession, location: str | Topic) -> Topic:
    """Resolve a location to a ``Topic``.

    The location is ``kafka://host:port/name``, an archive path ending in ``.parquet`` or ``.orc``, or
    otherwise a directory of text files. Options go in a query string, ``?name=value&...``: Kafka accepts
    ``partitions`` and connector options, and an archive accepts ``format`` and that format's options.
    """
    if isinstance(location, Topic):
        return location
    path, _, query = location.partition("?")
    url = urlsplit(path)
    options = dict(parse_qsl(query))
    if url.scheme == "kafka":
        name = url.path.strip("/")
        partitions = options.pop("partitions", None)
        if not (url.netloc and name):
            raise ValueError(f"expected kafka://host:port/name, got {location}")
        return KafkaTopic(
            spark, url.netloc, name, partitions and int(partitions), options
        )
    suffix = path.rstrip("/").rpartition(".")[2]
    if name := options.pop("format", suffix if suffix in ("parquet", "orc") else None):
        return ArchivedTopic(spark, path, table_format=TableFormat(name, options))
    return FolderTopic(spark, location)
