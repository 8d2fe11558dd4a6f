"""Broadcast models to executors that do not have the library installed."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_model[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast an object with its class definitions, which Spark would pickle by reference."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


@dataclass(frozen=True)
class _PickledPayload:
    """Wrapper around serialized bytes that unpickles to the original object."""

    content: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)
