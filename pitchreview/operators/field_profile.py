"""Profiles the fields of landed feeds, whatever they are, so that a changed format is noticed."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def body_fields(body: str | None) -> Counter:
    """How often each (path, kind of value) occurs in a body; none if it isn't one JSON object."""
    try:
        document = json.loads(body or "", parse_constant=_no_number, parse_int=float)
    except (ValueError, RecursionError):
        return Counter()
    # Values of one field are counted together: a path is built once, not for each value.
    found, todo = Counter(), [("", [document])] if isinstance(document, dict) else []
    while todo:
        prefix, objects = todo.pop()
        fields = defaultdict(list)
        for item in objects:
            for key, value in item.items():
                fields[key].append(value)
        for key, values in fields.items():
            path = prefix + key
            while values:
                kinds = Counter(map(type, values))
                for kind, n in kinds.items():
                    found[path, _KINDS.get(kind, "number")] += n
                if dict in kinds:
                    todo.append((f"{path}.", [v for v in values if isinstance(v, dict)]))
                path += "[]"
                values = [x for v in values if isinstance(v, list) for x in v] if list in kinds else []
    return found


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for body, landed_at in zip(batch.column("body"), batch.column("landed_at")):
            found = body_fields(body.as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in found], pa.string()), pa.array([k for _, k in found], pa.string()),
                 pa.array(found.values(), pa.int64()), pa.array([landed_at.as_py()] * len(found), landed_at.type)],
                ["path", "json_type", "n_values", "landed_at"])


def feed_field_profile(feeds: DataFrame) -> DataFrame:
    """Per field and kind of value: how many values and feeds have it, and when it first and last landed.

    Unknown fields at any depth count, so each body is walked where it is read;
    only its counts by field are summed over the feeds.
    """
    ship_package(feeds.sparkSession)
    kind = feeds.schema["landed_at"].dataType.simpleString()
    fields = feeds.select("landed_at", "body").mapInArrow(
        _profiled, f"path string, json_type string, n_values long, landed_at {kind}")
    return fields.groupBy("path", "json_type").agg(
        F.sum("n_values").alias("n_values"), F.count(F.lit(1)).alias("n_feeds"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
