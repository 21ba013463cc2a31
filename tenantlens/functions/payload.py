"""Fields of the request payload (``request_parameters``, JSON text).

The payload is parsed by Spark's JSON functions, never by Python. Ids are
accepted as JSON numbers or as quoted integer text; anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^-?[0-9]+$"
_MALFORMED = "_malformed"


def payload_text(payload: Column, key: str) -> Column:
    """The value of a top-level key as text; NULL if absent, JSON null, or when
    the payload is not a well-formed JSON object."""
    return F.when(is_json_object(payload), F.get_json_object(payload, f"$.{key}"))


def payload_id(payload: Column, key: str) -> Column:
    """A top-level key as BIGINT, accepting ``7`` and ``"7"``; NULL otherwise."""
    return integer_or_null(payload_text(payload, key))


def is_one_value(text: Column) -> Column:
    """Whether the whole text is one JSON value. Spark's parsers ignore what follows a value;
    here it has to be the only element of a list and also the value of a key, and no text
    that closes one of them early can close the other."""
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(listed, F.lit(False)) & F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()


def payload_keys(payload: Column) -> Column:
    """Top-level keys of a JSON object payload; NULL when the payload is not a JSON object."""
    return F.when(is_one_value(payload), F.json_object_keys(payload))


def payload_has_key(payload: Column, key: str) -> Column:
    """True when the payload is a JSON object holding ``key`` (a JSON null counts)."""
    return F.coalesce(F.array_contains(payload_keys(payload), F.lit(key)), F.lit(False))


def is_json_object(payload: Column) -> Column:
    """Whether the whole payload is one JSON object; text after the object rules it out."""
    return payload_keys(payload).isNotNull()


def payload_fields(payload: Column, *keys: str) -> Column:
    """The values of several top-level keys as text, from one parse; NULL when the whole
    payload isn't one JSON object."""
    schema = ", ".join(f"`{key}` string" for key in (*keys, _MALFORMED))
    fields = F.from_json(payload, schema, {"columnNameOfCorruptRecord": _MALFORMED, "allowUnquotedControlChars": "true"})
    return F.when(payload.rlike(r"^\s*\{") & is_one_value(payload), fields)


def parsed(fields: Column) -> Column:
    """Whether ``payload_fields`` found a JSON object."""
    return fields.isNotNull() & fields[_MALFORMED].isNull()


def integer_or_null(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def normalized_email(email: Column) -> Column:
    """Matching key for e-mail addresses: case and surrounding blanks ignored."""
    return F.lower(F.trim(email))
