"""JSON Lines text that may be dirty: strict validity, then typed fields.

Spark's JSON reader is forgiving: it accepts single quotes when asked and
ignores text after the first complete object. Validity here is strict JSON,
one object per line, so it is decided by a small Arrow-batched Python check;
the fields of the valid lines are then extracted on the JVM by ``from_json``.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

# The validity check is shipped to executors by value, so they run it without
# needing this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Numbers of any length and any depth of nesting are valid JSON.
_NO_LIMIT = str(2**31 - 1)

# Inferred JSON schemas order their keys alphabetically, so age comes first.
PERSON_JSON_SCHEMA = StructType([StructField("age", LongType()), StructField("name", StringType())])


def _reject_constant(name: str):
    raise ValueError(f"not strict JSON: {name}")


# One token of JSON behind white space: a sign, or a complete string, number or word.
_TOKEN = re.compile(
    r'[ \t\r\n]*+(?:([{}\[\],:])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null))"
)
# The length of an integer stands for its value, which Python refuses to build from very long text.
_STRICT = {"parse_constant": _reject_constant, "parse_int": len}


def _parse_deep(text: str):
    """What ``json.loads`` returns, for values nested deeper than it can follow."""
    holders, keys, before, at = [[]], [], "[", 0
    while token := _TOKEN.match(text, at):
        at, (sign, scalar) = token.end(), token.groups()
        holder = holders[-1]
        in_object = isinstance(holder, dict)
        if in_object and before in ("{", ",") and scalar and scalar[0] == '"':
            keys.append(json.loads(scalar))
            before = "key"
        elif (scalar or sign in ("{", "[")) and before == (":" if in_object else before) and before in (":", "[", ","):
            value = json.loads(scalar, **_STRICT) if scalar else {} if sign == "{" else []
            if in_object:
                holder[keys.pop()] = value
            else:
                holder.append(value)
            if sign:
                holders.append(value)
            before = sign or "value"
        elif sign == ":" and before == "key" or sign == "," and before == "value" and len(holders) > 1:
            before = sign
        elif sign == ("}" if in_object else "]") and before in ("value", "{" if in_object else "[") and len(holders) > 1:
            holders.pop()
            before = "value"
        else:
            raise ValueError("not strict JSON")
        if len(holders) == 1 and before == "value":
            break
    if len(holders) > 1 or before != "value" or text[at:].strip(" \t\r\n"):
        raise ValueError("not strict JSON")
    return holders[0][0]


def parse_object(text: str) -> dict | None:
    """The object that a text holds, or None if it isn't exactly one strict JSON object. Integers are not their true value."""
    try:
        try:
            value = json.loads(text, **_STRICT)
        except RecursionError:
            value = _parse_deep(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@F.pandas_udf(BooleanType())
def is_json_object(values: pd.Series) -> pd.Series:
    """True when the text, apart from surrounding white space, is exactly one strict JSON object."""
    return values.map(lambda text: text is not None and parse_object(text) is not None).astype(bool)


def parse_json_fields(value: Column, schema: StructType) -> Column:
    """Fields of a JSON object as a struct; missing or null keys are null, escapes decoded."""
    return F.from_json(value, schema, {"allowSingleQuotes": "false", "mode": "PERMISSIVE", "maxNumLen": _NO_LIMIT, "maxNestingDepth": _NO_LIMIT})


def split_json_lines(lines: DataFrame, schema: StructType = PERSON_JSON_SCHEMA, column: str = "value"):
    """Split JSON Lines into (typed valid rows, invalid lines as stored).

    Both outputs keep repeated lines. The check runs once per line; callers
    that use both outputs should persist ``lines`` first.
    """
    checked = lines.select(F.col(column).alias("value"), is_json_object(F.col(column)).alias("_valid"))
    valid = checked.filter("_valid").select(parse_json_fields(F.col("value"), schema).alias("r")).select("r.*")
    invalid = checked.filter(~F.col("_valid")).select("value")
    return valid, invalid
