"""Typed table schemas written as ``"name type, name type"`` without a running session."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<double>": T.ArrayType(T.DoubleType()),
    "array<string>": T.ArrayType(T.StringType()),
}
_FIELD = re.compile(r"\s*(\w+)\s+(decimal\(\d+,\d+\)|array<\w+>|\w+)\s*(?:,|$)")


def schema(text: str) -> T.StructType:
    """A StructType from ``"a int, b decimal(10,2)"`` using the types the tables use."""
    fields = []
    for name, type_name in _FIELD.findall(text):
        m = re.match(r"decimal\((\d+),(\d+)\)", type_name)
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[type_name]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)
