"""Helpers for sending settings and models to executors as plan literals or broadcast variables."""

import json
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build one constant-folded nested literal; ``lit`` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even where this package is not installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a fixed-size object, such as a model or a tokenizer."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
