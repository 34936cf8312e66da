"""A brute-force, row-by-row reading of JSON lines with Python's json module.

Used by the tests as an independent statement of the staging load rules.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta
from decimal import Decimal, InvalidOperation

_WS = re.compile(r"^\s+|\s+$")
_EPOCH = datetime(1970, 1, 1)


def _reject_constant(value):
    raise ValueError(value)


def parse_object(line: str):
    """The single JSON object a line holds, or None when it is not exactly one object."""
    text = _WS.sub("", line)
    try:
        obj = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=dict)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


class Bad(Exception):
    pass


def _number(value):
    if isinstance(value, bool) or value is None:
        raise Bad()
    if isinstance(value, (int, float)):
        return Decimal(repr(value)) if isinstance(value, float) else Decimal(value)
    if isinstance(value, str):
        try:
            d = Decimal(value.strip())
        except InvalidOperation:
            raise Bad() from None
        if not d.is_finite():
            raise Bad()
        return d
    raise Bad()


def convert(value, dtype):
    if value is None:
        return None
    if dtype == "string":
        if isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":")) if isinstance(value, (dict, list)) else str(value).lower() if isinstance(value, bool) else str(value)
    if value == "":
        return None
    d = _number(value)
    if dtype == "double":
        f = float(d)
        if math.isinf(f) or math.isnan(f):
            raise Bad()
        return f
    if d != d.to_integral_value():
        raise Bad()
    i = int(d)
    if dtype == "int" and not -(2**31) <= i < 2**31:
        raise Bad()
    if not -(2**63) <= i < 2**63:
        raise Bad()
    if dtype == "timestamp_ntz":
        return _EPOCH + timedelta(milliseconds=i)
    return i


def load(rows, columns):
    """(accepted rows, rejects) from (source_file, line_no, line) rows; columns = [(name, key, dtype)]."""
    accepted, rejects = [], []
    for source_file, line_no, line in rows:
        if line is None or _WS.sub("", line) == "":
            continue
        obj = parse_object(line)
        if obj is None:
            rejects.append((source_file, line_no, "malformed", line))
            continue
        try:
            accepted.append(tuple(convert(obj.get(key), dtype) for _, key, dtype in columns))
        except Bad:
            rejects.append((source_file, line_no, "bad_value", line))
    return accepted, rejects
