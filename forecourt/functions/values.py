"""Helpers for reusing values within a column expression."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Create a single literal from a list or dict of any size. ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
