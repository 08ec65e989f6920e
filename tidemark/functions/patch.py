"""JSON Patch (RFC 6902) between two JSON documents.

The diff walks objects name by name: a name only in the old document is
removed, one only in the new is added, and a name in both is diffed further
when both values are objects, else replaced.  Lists are replaced whole when
they differ.  Applying the result to the old document gives the new one.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers get this module's code with the function, so the helper runs
# on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pointer(parts: list[str]) -> str:
    return "".join("/" + p.replace("~", "~0").replace("/", "~1") for p in parts)


def diff(old, new, at: list[str] | None = None) -> list[dict]:
    """Operations turning ``old`` into ``new`` (both parsed JSON values)."""
    at = at or []
    if isinstance(old, dict) and isinstance(new, dict):
        ops = []
        for name in old:
            if name not in new:
                ops.append({"op": "remove", "path": _pointer(at + [name])})
        for name, value in new.items():
            if name not in old:
                ops.append({"op": "add", "path": _pointer(at + [name]), "value": value})
            elif not same(old[name], value):
                ops.extend(diff(old[name], value, at + [name]))
        return ops
    if same(old, new):
        return []
    return [{"op": "replace", "path": _pointer(at), "value": new}]


def same(a, b) -> bool:
    """Equality of JSON values: 1 equals 1.0, but true is not 1."""
    if isinstance(a, bool) or isinstance(b, bool):
        return type(a) is type(b) and a == b
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b
    return type(a) is type(b) and a == b


def patch_text(old: str | None, new: str | None) -> str | None:
    """The patch from one JSON text to another, as JSON array text."""
    if new is None:
        return None
    if old is None:
        return "[]"
    return json.dumps(diff(json.loads(old), json.loads(new)), ensure_ascii=False, separators=(",", ":"))


@F.pandas_udf(T.StringType())
def json_patch(old: pd.Series, new: pd.Series) -> pd.Series:
    """Arrow-batched :func:`patch_text` over two JSON text columns."""
    return pd.Series([patch_text(o if isinstance(o, str) else None, n if isinstance(n, str) else None)
                      for o, n in zip(old, new)], dtype=object)
