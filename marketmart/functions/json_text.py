"""Strict JSON shape check of raw text lines.

Spark's own JSON readers are lenient in ways a feed audit must not be: `parse_json` accepts trailing
text after the value and rejects repeated keys, and the JSON reader accepts single quotes. RFC 8259 is
checked here with Python's standard parser on Arrow batches; all field extraction stays in Spark.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_JSON = 0
JSON_SCALAR_OR_ARRAY = 1
JSON_OBJECT = 2

JSON_BLANKS = " \t\n\r\f\v"


def _reject_constant(name: str):
    raise ValueError(f"non-finite number {name}")


def _kind(text: str | None) -> int:
    if text is None:
        return NOT_JSON
    try:
        value = json.loads(text.strip(JSON_BLANKS), parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return NOT_JSON
    return JSON_OBJECT if isinstance(value, dict) else JSON_SCALAR_OR_ARRAY


def _keys(text: str | None) -> list[str] | None:
    return list(json.loads(text.strip(JSON_BLANKS))) if _kind(text) == JSON_OBJECT else None


@F.pandas_udf(T.IntegerType())
def _json_kind_udf(lines: pd.Series) -> pd.Series:
    return lines.map(_kind).astype("int32")


@F.pandas_udf(T.ArrayType(T.StringType()))
def _json_keys_udf(lines: pd.Series) -> pd.Series:
    return lines.map(_keys)


# Marked non-deterministic only so the optimizer evaluates it once per row instead of copying the call
# into every expression that uses its result.
_json_kind_once = _json_kind_udf.asNondeterministic()


def json_kind(c: Column | str) -> Column:
    """0 when the text is not exactly one JSON value, 1 for a scalar or array, 2 for an object."""
    return _json_kind_once(F.col(c) if isinstance(c, str) else c)


def json_keys(c: Column | str) -> Column:
    """The different top-level keys of a text that is exactly one JSON object, else NULL."""
    return _json_keys_udf(F.col(c) if isinstance(c, str) else c)


def is_json(c: Column | str) -> Column:
    return json_kind(c) > NOT_JSON


def is_json_object(c: Column | str) -> Column:
    return json_kind(c) == JSON_OBJECT
