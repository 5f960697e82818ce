"""Reads landed bodies that should hold one JSON object and nothing else.

A JSON parser stops at the end of the first value and ignores what follows. A
body is therefore parsed as the only element of a list with a marker behind it:
the marker is only found if the body ends where its document does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S


def _enclosed(body: Column) -> Column:
    return F.concat(F.lit('{"documents":['), body, F.lit('],"end":true}'))


def parse_body(body: Column, document: T.StructType) -> Column:
    """The parsed body, to be read with ``document_of`` and ``is_whole``; NULL for a NULL body."""
    enclosing = T.StructType([T.StructField("documents", T.ArrayType(document)), T.StructField("end", T.BooleanType()),
                              T.StructField("_corrupt", T.StringType())])
    return F.from_json(_enclosed(body), enclosing, S.JSON_OPTIONS)


def document_of(parsed: Column) -> Column:
    return F.get(parsed["documents"], 0)


def is_whole(parsed: Column) -> Column:
    """Whether the body was one document whose declared fields have their types."""
    return F.coalesce(
        parsed["_corrupt"].isNull() & parsed["end"] & (F.array_size(parsed["documents"]) == 1), F.lit(False))


def is_one_object(body: Column) -> Column:
    """Whether a body is exactly one JSON object, whatever its fields hold."""
    whole = F.try_parse_json(_enclosed(body))
    first, second, end = (F.try_variant_get(whole, path, "variant") for path in ("$.documents[0]", "$.documents[1]", "$.end"))
    return F.coalesce(F.schema_of_variant(first).startswith("OBJECT") & second.isNull() & end.isNotNull(), F.lit(False))
