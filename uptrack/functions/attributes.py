"""Reading the alarm kind out of an event's JSON attributes.

The attributes are parsed once into a VARIANT, so the kind is accepted only when the text
is a JSON object whose ``alarm`` member (exact name) is a JSON string. Numbers, objects,
arrays and JSON null in that member give no kind, unlike ``get_json_object``, which would
return their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ALARM_PATH = "$.alarm"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _parsed(attributes: Column) -> Column:
    """The text as VARIANT, NULL unless all of it is one JSON value.

    The parser ignores what follows a value. Inside brackets and as a member such a rest breaks
    the syntax of one or the other, so where both are valid the list holds the text's value alone.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), attributes, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), attributes, F.lit("}")))
    return F.when(as_member.isNotNull(), F.variant_get(in_list, "$[0]", "variant"))


def string_member(attributes: Column, path: str) -> Column:
    """The text of one member as stored, NULL unless ``attributes`` is JSON and the member a string."""
    return _once(
        F.variant_get(_parsed(attributes), path, "variant"),
        lambda member: F.when(F.schema_of_variant(member) == "STRING", F.variant_get(member, "$", "string")),
    )


def alarm_kind(attributes: Column) -> Column:
    """The alarm kind as stored (case and spaces kept), or NULL when it cannot be read."""
    return string_member(attributes, ALARM_PATH)


def has_alarm_kind(attributes: Column, kinds: Iterable[str]) -> Column:
    """Whether the alarm kind is one of ``kinds``. Text that holds none of them, nor an escape that
    could spell one, is not parsed."""
    kinds = list(kinds)
    possible = reduce(Column.__or__, [attributes.contains(text) for text in ("\\", *kinds)])
    return possible & alarm_kind(attributes).isin(kinds)


def unreadable_reason(attributes: Column) -> Column:
    """Why no alarm kind can be read, or NULL when it can.

    In order: ``null_text``, ``not_json`` (empty text included), ``not_object`` (the text
    ``null`` included), ``no_alarm`` (no member named exactly ``alarm``), ``not_string``.
    """
    def reason(parsed: Column) -> Column:
        member = F.variant_get(parsed, ALARM_PATH, "variant")
        return (
            F.when(attributes.isNull(), F.lit("null_text"))
            .when(parsed.isNull(), F.lit("not_json"))
            .when(~F.schema_of_variant(parsed).startswith("OBJECT"), F.lit("not_object"))
            .when(member.isNull(), F.lit("no_alarm"))
            .when(F.schema_of_variant(member) != "STRING", F.lit("not_string"))
        )

    return _once(_parsed(attributes), reason)
