"""Reserved cloud capacity recommendations from billing and pricing data, built on Spark."""

from baseload.parameters import Capacity, Evaluation, ParameterError, Period

__all__ = ["Capacity", "Evaluation", "ParameterError", "Period"]
