"""Clients that deliver payloads to a pub/sub channel."""

import uuid
from collections.abc import Callable
from contextlib import closing
from functools import partial
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from signalflow.sources.filesystem import Folder

DELIVERY_SCHEMA = "channel string, payload string"


class Publisher(Protocol):
    """Client interface required by `publish_channel`. Redis clients satisfy it directly."""

    def publish(self, channel: str, payload: str, /) -> object: ...

    def close(self) -> None: ...


class RecordingPublisher:
    """Writes messages to a shared directory as `DELIVERY_SCHEMA` rows, for dry runs and audits."""

    def __init__(self, folder: str, rows_per_file: int = 100_000):
        self._files, self._folder = FileSystem.from_uri(folder)
        self._files.create_dir(self._folder)
        self._rows_per_file = rows_per_file
        self._pending = []

    def publish(self, channel: str, payload: str) -> None:
        self._pending.append({"channel": channel, "payload": payload})
        if len(self._pending) >= self._rows_per_file:
            self._flush()

    def close(self) -> None:
        if self._pending:
            self._flush()

    def _flush(self) -> None:
        # Readers skip underscore-prefixed files, so a failed task never exposes a partial file.
        file_name = f"{uuid.uuid4().hex}.parquet"
        temp_path = f"{self._folder}/_{file_name}"
        pq.write_table(
            pa.Table.from_pylist(self._pending), temp_path, filesystem=self._files
        )
        self._files.move(temp_path, f"{self._folder}/{file_name}")
        self._pending.clear()


class PipelinedPublisher:
    """Batches payloads in a Redis pipeline to reduce network round trips."""

    def __init__(self, client: Any, payloads_per_call: int = 1000):
        self._client = client
        self._pipeline = client.pipeline(transaction=False)
        self._payloads_per_call = payloads_per_call

    def publish(self, channel: str, payload: str) -> None:
        self._pipeline.publish(channel, payload)
        if len(self._pipeline) >= self._payloads_per_call:
            self._pipeline.execute()

    def close(self) -> None:
        with closing(self._client):
            self._pipeline.execute()


def make_publisher_factory(
    spark: SparkSession, location: str
) -> Callable[[], Publisher]:
    """Return a factory that tasks call to create a publisher for `location`.

    `redis://` and `rediss://` URLs connect to Redis. Any other location is used as the output
    directory of a `RecordingPublisher`.
    """
    if location.startswith(("redis://", "rediss://")):
        return partial(_connect_redis, location)
    return partial(RecordingPublisher, Folder(spark, location).uri)


def _connect_redis(url: str) -> Publisher:
    try:
        import redis
    except ImportError as error:
        raise RuntimeError(
            "publishing to Redis needs the redis package on executors"
        ) from error
    return PipelinedPublisher(redis.Redis.from_url(url))
