"""Broadcast support for models and lookup tables shared across tasks."""

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from roadflow.functions.udfs import register_pickle_by_value

MAX_BROADCAST_BYTES = 256 << 20

T = TypeVar("T")


class CachedBroadcast(Generic[T]):
    """A size-limited broadcast variable that each Python worker deserialises once and caches.

    Any state cached on the object therefore persists across tasks. Its class is pickled by value,
    so executors do not need this library installed.
    """

    def __init__(self, spark: SparkSession, value: T):
        register_pickle_by_value()
        payload = cloudpickle.dumps(value)
        if len(payload) > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"{len(payload)} bytes are too many to send to every executor"
            )
        self._broadcast = spark.sparkContext.broadcast({"packed": payload})

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]
