"""JSON handling on Spark's VARIANT type.

A received body is checked once with ``try_parse_json``. VARIANT keeps the
JSON type of every value, so a stamped message can be written back with
numbers still numbers and strings still strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four white-space characters JSON allows around a value.
JSON_WHITESPACE = " \t\n\r"


def _one_brace(body: Column) -> Column:
    """Whether an object starts a trimmed text and its only ``}`` ends it, so that
    nothing can follow the object."""
    return body.startswith("{") & (F.instr(body, "}") == F.length(body))


def json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else null.

    ``try_parse_json`` stops after the first complete value and ignores what
    follows. The text is therefore parsed as the only element of an array, so
    that a second value or a surplus brace breaks the array or lengthens it.
    Only a ``]`` right after the object could end that array early; a text with
    a ``]`` must also parse as a field of an object, where it could not. Most
    texts have one ``}``, at their end, and need neither check.
    """
    body = F.btrim(text, F.lit(JSON_WHITESPACE))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"field":'), text, F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    whole = ~text.contains("]") | field.isNotNull()
    return F.when(
        _one_brace(body) | (body.startswith("{") & body.endswith("}") & alone & whole),
        F.try_variant_get(listed, "$[0]", "variant"),
    )


def is_json_object(text: Column) -> Column:
    """Whether ``json_object`` gives a value: the same rules, without taking the value out."""
    body = F.btrim(text, F.lit(JSON_WHITESPACE))
    listed = F.concat(F.lit("["), text, F.lit("]"))
    alone = F.json_array_length(listed) == F.lit(1)
    field = F.try_parse_json(F.concat(F.lit('{"field":'), text, F.lit("}")))
    whole = ~text.contains("]") | field.isNotNull()
    ends_well = _one_brace(body) | (body.startswith("{") & body.endswith("}") & alone & whole)
    found = ends_well & F.try_parse_json(listed).isNotNull()
    return F.coalesce(found, F.lit(False))


def parsed_once(value: Column) -> Column:
    """``value`` for a ``select``, computed once a row.

    Spark copies an expression into every filter on its result, which would
    parse a text again for each. It does not move filters below an ``explode``.
    """
    return F.explode(F.array(value))


def stamped_message(obj: Column, ts_ms: Column, key: str = "ts") -> Column:
    """JSON text of ``obj`` with ``key`` set to ``ts_ms``.

    Any value the client sent under ``key`` is replaced; every other key and
    value is kept with its JSON type.
    """
    fields = F.try_variant_get(obj, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _v: k != F.lit(key))
    return F.to_json(
        F.map_concat(kept, F.create_map(F.lit(key), ts_ms.cast("variant")))
    )
