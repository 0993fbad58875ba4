"""Strict extraction of JSON values as text.

Spark's JSON functions accept trailing text after the first value
(``{"a": 1}}`` parses) and rewrite number literals (``1.50`` becomes ``1.5``,
``1793077066798.0`` becomes ``1.793077066798E12``). Loading needs both a strict
validity check and numbers exactly as written, so values are extracted with
the standard-library parser inside an Arrow-batched pandas UDF. Each body is
parsed once; typing and everything after it runs in the JVM.
"""

from __future__ import annotations

import json
import re

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Status of a parsed body.
OK, EMPTY, MALFORMED, NOT_OBJECT = "ok", "empty", "malformed", "not_object"

_SEGMENT = re.compile(r"""\[\s*'((?:[^'\\]|\\.)*)'\s*\]|\[\s*"((?:[^"\\]|\\.)*)"\s*\]|\.([A-Za-z_][A-Za-z0-9_]*)""")


def parse_path(path: str) -> tuple[str, ...]:
    """Split a JSON path such as ``$['artist']``, ``$.a.b`` or ``$["a"]['b']`` into keys."""
    path = path.strip()
    if not path.startswith("$"):
        raise ValueError(f"JSON path must start with $: {path!r}")
    keys, pos = [], 1
    while pos < len(path):
        m = _SEGMENT.match(path, pos)
        if not m:
            raise ValueError(f"unsupported JSON path: {path!r}")
        quoted = m.group(1) if m.group(1) is not None else m.group(2)
        keys.append(quoted.replace("\\'", "'").replace('\\"', '"') if quoted is not None else m.group(3))
        pos = m.end()
    if not keys:
        raise ValueError(f"JSON path names no key: {path!r}")
    return tuple(keys)


class _Constant(ValueError):
    pass


def _reject_constant(name: str):
    raise _Constant(name)


def _as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if value is True:
        return "true"
    if value is False:
        return "false"
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _storable(text):
    """``text`` with every half of a surrogate pair that stands alone (such as a lone \\ud83d
    escape) replaced by U+FFFD; no encoding can hold one."""
    if text is None or text.isascii():
        return text
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _lookup(obj, keys):
    for k in keys:
        if not isinstance(obj, dict) or k not in obj:
            return None
        obj = obj[k]
    return obj


def parse_bodies(bodies: pd.Series, paths: list[tuple[str, ...]], with_keys: bool) -> pd.DataFrame:
    """Parse each body; return status, one text per path and (optionally) top-level keys."""
    n = len(paths)
    status, keys_out = [], []
    values = [[] for _ in range(n)]
    for body in bodies:
        vals, keys = [None] * n, None
        if body is None or body.strip() == "":
            st = EMPTY
        else:
            try:
                # Numbers stay as the literal text; NaN/Infinity are not JSON.
                doc = json.loads(body, parse_float=str, parse_int=str, parse_constant=_reject_constant)
            except (ValueError, RecursionError):
                st = MALFORMED
            else:
                if isinstance(doc, dict):
                    st = OK
                    vals = [_storable(_as_text(_lookup(doc, p))) for p in paths]
                    keys = [_storable(k) for k in doc]
                else:
                    st = NOT_OBJECT
        status.append(st)
        for i in range(n):
            values[i].append(vals[i])
        keys_out.append(keys)
    out = {"status": status}
    for i in range(n):
        out[f"v{i + 1}"] = values[i]
    if with_keys:
        out["keys"] = keys_out
    return pd.DataFrame(out)


def json_values(body: Column, paths: list[str], with_keys: bool = False) -> Column:
    """Struct of ``status`` ('ok', 'empty', 'malformed', 'not_object'), ``v1..vN``
    (the text at each path: string content decoded, numbers as written,
    true/false as words, NULL for JSON null or a missing key) and, with
    ``with_keys``, ``keys`` (the object's top-level keys).
    """
    parsed = [parse_path(p) for p in paths]
    fields = [T.StructField("status", T.StringType())]
    fields += [T.StructField(f"v{i + 1}", T.StringType()) for i in range(len(parsed))]
    if with_keys:
        fields.append(T.StructField("keys", T.ArrayType(T.StringType())))
    schema = T.StructType(fields)

    @F.pandas_udf(schema)
    def _parse(b: pd.Series) -> pd.DataFrame:
        return parse_bodies(b, parsed, with_keys)

    return _parse(body)


# Ship this module's helpers to the Python workers with the UDF itself, so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
