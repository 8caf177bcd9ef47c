"""Broadcast fitted models to executors that do not have this package installed."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model along with its class definitions. Its size must be bounded by its own parameters.

    A regular broadcast pickles classes by reference, so tasks could only load it where the package is installed.
    """
    return spark.sparkContext.broadcast(_PickleByValue(model))


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that serializes `model` with cloudpickle and unpickles as the model itself."""

    model: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)
