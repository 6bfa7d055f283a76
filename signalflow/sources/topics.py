"""Unkeyed message logs backed by Kafka (`kafka://<brokers>/<topic>`) or a Parquet directory.

Kafka topics require Spark's Kafka connector on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalflow.sources.collection import Collection
from signalflow.sources.keyed_table import Batch
from signalflow.sources.tables import stream_table

MESSAGE_SCHEMA = "msg_offset bigint, ts timestamp, payload string"
KAFKA_BATCH_MESSAGES = 10_000_000

_KAFKA = "kafka://"
_SEQUENCE_HEADER = "msg_offset"
_PARTITION_BITS, _OFFSET_BITS = 7, 14


class FolderTopic:
    """A message log backed by Parquet files. Appends are idempotent per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def create(self) -> None:
        """Initialize the topic so it can be read before any messages are written."""
        Collection(self._spark, self._path).declare(StructType.fromDDL(MESSAGE_SCHEMA))

    def subscribe(self, batch_size: int | None = None) -> DataFrame:
        """Stream the topic, reading at most `batch_size` files per micro-batch."""
        return stream_table(self._spark, self._path, MESSAGE_SCHEMA, batch_size)

    def append(self, messages: DataFrame, batch: Batch) -> None:
        output_df = messages.select("msg_offset", "ts", "payload")
        Collection(self._spark, self._path).append(output_df, batch.label)


class KafkaTopic:
    """A Kafka topic with any number of partitions. Replaying a batch may produce duplicates."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.brokers, _, self.name = location.removeprefix(_KAFKA).partition("/")
        if not (self.brokers and self.name):
            raise ValueError(f"expected {_KAFKA}<brokers>/<topic>, got {location}")

    def create(self) -> None:
        """Do nothing; Kafka topics are created by the brokers or their administrators."""

    def subscribe(self, batch_size: int | None = None) -> DataFrame:
        """Stream the topic, reading at most `batch_size` messages per micro-batch."""
        reader = self._spark.readStream.format("kafka").options(**self._connection())
        records = reader.load(
            subscribe=self.name,
            startingOffsets="earliest",
            includeHeaders=True,
            maxOffsetsPerTrigger=batch_size or KAFKA_BATCH_MESSAGES,
        )
        return from_kafka(records)

    def append(self, messages: DataFrame, batch: Batch) -> None:
        to_kafka(messages).write.format("kafka").options(**self._connection()).save(
            topic=self.name
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers}


def to_kafka(messages: DataFrame) -> DataFrame:
    """Build Kafka records with a sequence header, since Kafka only orders within a partition."""
    sequence = F.col("msg_offset").cast("string").cast("binary").alias("value")
    header = F.struct(F.lit(_SEQUENCE_HEADER).alias("key"), sequence)
    return messages.select(
        F.col("payload").alias("value"), F.array(header).alias("headers")
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with a `msg_offset` that orders them across partitions.

    The offset comes from the header written by `to_kafka`. Records from other producers are
    ordered by millisecond timestamp, then by the low bits of their partition and offset. A topic
    should not mix records with and without the header.
    """
    headers = F.filter("headers", lambda header: header["key"] == _SEQUENCE_HEADER)
    header_offset = F.get(headers, 0)["value"].cast("string").try_cast("bigint")
    fallback_offset = F.unix_millis("timestamp")
    for name, bits in (("partition", _PARTITION_BITS), ("offset", _OFFSET_BITS)):
        fallback_offset = F.shiftleft(fallback_offset, bits) + F.col(name) % 2**bits
    return records.select(
        F.coalesce(header_offset, fallback_offset).alias("msg_offset"),
        F.col("timestamp").alias("ts"),
        F.col("value").cast("string").alias("payload"),
    )


def open_topic(spark: SparkSession, location: str) -> FolderTopic | KafkaTopic:
    """Return the topic at `location`. Its messages conform to `MESSAGE_SCHEMA`."""
    topic_cls = KafkaTopic if location.startswith(_KAFKA) else FolderTopic
    return topic_cls(spark, location)
