"""Serialize broadcast values so that executors can load them without this package installed."""

import pickle

from pyspark import cloudpickle


class PickleByValue:
    """A wrapper that serializes `value` with cloudpickle and unpickles as `value` itself.

    Broadcasts use standard pickle, which would serialize the value's classes by reference only.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
