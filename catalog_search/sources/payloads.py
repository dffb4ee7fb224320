"""Reading ingest request bodies: ``{"items": [item, ...]}`` as JSON text.

Each body is parsed once, inside the tasks, by a parser that accepts exactly
the valid JSON texts, whatever their size, and keeps numbers as written.  All
checks on the parsed items are column expressions.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from catalog_search.sources.tables import ITEM_FIELDS
from catalog_search.workers import ensure_importable

REQUIRED_FIELDS = ("obj_type", "description")

#: Request bodies that a task holds as Python objects.
BODIES_AT_ONCE = 16

_FLAGS = ("is_object", "mistyped")
BODY_TYPE = StructType([StructField("valid", BooleanType()), StructField("items", ArrayType(StructType(
    [StructField(f, BooleanType()) for f in _FLAGS] + [StructField(f, StringType()) for f in ITEM_FIELDS])))])
_ARROW_BODY = pa.struct([("valid", pa.bool_()), ("items", pa.list_(pa.struct(
    [(f, pa.bool_()) for f in _FLAGS] + [(f, pa.string()) for f in ITEM_FIELDS])))])


class Raw(str):
    """JSON text that stands for itself: a number as written, or a sign."""


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


#: Objects become tuples of (name, value), so that order and repeated names survive.
_DECODER = json.JSONDecoder(object_pairs_hook=tuple, parse_int=Raw, parse_float=Raw, parse_constant=_not_json)
_SPACE = re.compile(r"[ \t\n\r]*")
_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?")
_WORDS = {"true": True, "false": False, "null": None}


def _scalar(text: str, at: int):
    """The string, number or literal at a place in ``text``, and where it ends."""
    if text[at] == '"':
        return scanstring(text, at + 1)
    for word, value in _WORDS.items():
        if text.startswith(word, at):
            return value, at + len(word)
    number = _NUMBER.match(text, at)
    if not number:
        raise ValueError(f"no value at {at}")
    return Raw(number.group()), number.end()


def decode_deep(text: str):
    """What ``_DECODER`` makes of ``text``, with a list of the open arrays and objects in place of recursion."""
    text += "\0"  # every look ahead finds a character
    skip = lambda at: _SPACE.match(text, at).end()
    opened: list[list] = [[]]
    closers, names = [""], []
    at = skip(0)
    while True:
        # A value starts here.
        if text[at] in "[{":
            closers.append("]" if text[at] == "[" else "}")
            opened.append([])
            at = skip(at + 1)
            if text[at] != closers[-1]:
                at = _name(text, at, skip, names) if closers[-1] == "}" else at
                continue
        else:
            value, at = _scalar(text, at)
            opened[-1].append((names.pop(), value) if closers[-1] == "}" else value)
            at = skip(at)
        # A value or an empty array or object has ended: close all that end with it.
        while closers[-1] and text[at] == closers[-1]:
            value = opened.pop() if closers.pop() == "]" else tuple(opened.pop())
            opened[-1].append((names.pop(), value) if closers[-1] == "}" else value)
            at = skip(at + 1)
        if not closers[-1]:
            if at != len(text) - 1:
                raise ValueError(f"text behind the value at {at}")
            return opened[0][0]
        if text[at] != ",":
            raise ValueError(f"no comma at {at}")
        at = skip(at + 1)
        if closers[-1] == "}":
            at = _name(text, at, skip, names)


def _name(text: str, at: int, skip, names: list[str]) -> int:
    """Read the name of an object's member; returns where its value starts."""
    if text[at] != '"':
        raise ValueError(f"no name at {at}")
    name, at = scanstring(text, at + 1)
    at = skip(at)
    if text[at] != ":":
        raise ValueError(f"no colon at {at}")
    names.append(name)
    return skip(at + 1)


def decode(text: str):
    """A JSON text of any depth: arrays as lists, objects as tuples of (name, value), numbers as ``Raw``."""
    try:
        return _DECODER.decode(text)
    except RecursionError:
        return decode_deep(text)


def compact(value) -> str:
    """A decoded value as JSON text without white space."""
    out, todo = [], [value]
    while todo:
        value = todo.pop()
        if isinstance(value, Raw):
            out.append(value)
        elif isinstance(value, (list, tuple)):
            parts = [Raw("[")] if isinstance(value, list) else [Raw("{")]
            for i, member in enumerate(value):
                parts += [Raw(",")] if i else []
                parts += [member] if isinstance(value, list) else [member[0], Raw(":"), member[1]]
            todo += reversed([*parts, Raw("]" if isinstance(value, list) else "}")])
        else:
            out.append(json.dumps(value, ensure_ascii=False))
    return "".join(out)


def _item(element) -> dict:
    if not isinstance(element, tuple):
        return {"is_object": False, "mistyped": False}
    item = {"is_object": True, "mistyped": False}
    members = dict(element)
    for field in ITEM_FIELDS:
        value = members.get(field)
        if value is not None:
            if not isinstance(value, str) or isinstance(value, Raw):
                item["mistyped"] = True
                value = compact(value)
            item[field] = value.encode("utf-8", "replace").decode()  # escapes can name half a surrogate pair
    return item


def parse_body(body: str | None) -> dict:
    """Whether a body is valid JSON, and its items (None unless it is an object with an items array)."""
    try:
        value = decode(body or "")
    except ValueError:
        return {"valid": False, "items": None}
    items = dict(value).get("items") if isinstance(value, tuple) else None
    return {"valid": True, "items": [_item(x) for x in items] if isinstance(items, list) else None}


def _parse_bodies(bodies: pa.Array) -> pa.Array:
    """Parse a few bodies at a time: as Python objects they take many times the memory of their text."""
    parts = [pa.array([parse_body(b) for b in bodies.slice(at, BODIES_AT_ONCE).to_pylist()], _ARROW_BODY)
             for at in range(0, len(bodies), BODIES_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], _ARROW_BODY)


def _parse_batches(batches):
    """Pass results on a few bodies at a time, so that those of a whole batch are never held."""
    for batch in batches:
        for at in range(0, len(batch), BODIES_AT_ONCE):
            few = batch.slice(at, BODIES_AT_ONCE)
            yield pa.RecordBatch.from_arrays([few.column("payload_id"), *_parse_bodies(few.column("body")).flatten()],
                                             ["payload_id", "valid", "items"])


def parsed(payloads: DataFrame) -> DataFrame:
    """``payload_id, valid, items`` of each request.  A null body is not valid JSON."""
    ensure_importable(payloads.sparkSession)
    key = payloads.select("payload_id").schema
    return payloads.select("payload_id", "body").mapInArrow(_parse_batches, StructType([*key.fields, *BODY_TYPE.fields]))


def item_problem(item: Column) -> Column:
    """First reason an element cannot be stored, null when it can.

    'missing_obj_type' and 'missing_description' for an absent or null
    required field (an element that is not an object lacks both);
    'not_a_string' when any item field holds a non-null non-string value.
    """
    missing = F.coalesce(*[F.when(item[f].isNull(), F.lit(f"missing_{f}")) for f in REQUIRED_FIELDS])
    return F.coalesce(missing, F.when(item["mistyped"], F.lit("not_a_string")))


def rejection() -> Column:
    """Why a ``parsed`` body is rejected whole, null if it is accepted.

    The first that applies: 'malformed_json', 'no_items_list' (not an object
    with an items array), 'bad_item' (some element cannot be stored).
    """
    return (F.when(~F.col("valid"), F.lit("malformed_json"))
            .when(F.col("items").isNull(), F.lit("no_items_list"))
            .when(F.exists("items", lambda x: item_problem(x).isNotNull()), F.lit("bad_item")))


def payload_status(payloads: DataFrame) -> DataFrame:
    """Per payload: ``reason`` it is rejected whole, and ``n_items`` (0 if rejected)."""
    return parsed(payloads).select("payload_id", rejection().alias("reason"), "items").select(
        "payload_id", "reason", F.when(F.col("reason").isNull(), F.size("items")).otherwise(0).alias("n_items"))


def elements(bodies: DataFrame) -> DataFrame:
    """One row per element of each items array of ``parsed`` bodies: ``payload_id, item_no, item``."""
    return bodies.select("payload_id", F.posexplode("items").alias("pos", "item")).select(
        "payload_id", (F.col("pos") + 1).alias("item_no"), "item")


def item_rows(items: DataFrame) -> DataFrame:
    """``elements`` with the eight item fields as columns."""
    return items.select("payload_id", "item_no", *[F.col(f"item.{f}") for f in ITEM_FIELDS])


def read_payload_files(spark, path: str, id_field: str = "batch_no") -> DataFrame:
    """Request bodies written as JSON lines (``{"<id_field>": n, "body": "..."}``), as a payload table.

    This is the form the extraction job writes its bodies in; the result has
    ``payload_id, body`` and feeds the same parsing, validation and ingest
    as logged requests.
    """
    raw = spark.read.schema(f"{id_field} bigint, body string").json(path)
    return raw.select(F.col(id_field).alias("payload_id"), "body")
