"""Forecast JSON parsing: strict about document structure, lenient about array values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schemas import METRICS, Metric

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_NUMERIC_STRING_PATTERN = (
    r'\A"(?: *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *|NaN)"\z'
)


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of the DDL ``fields``; null unless it is exactly one JSON object."""
    return _parse_json_strict(text, fields, as_list=False)


def parse_forecasts(
    text: Column, fields: Sequence[str], metrics: Sequence[Metric], as_list: bool
) -> Column:
    """Parse ``text`` into a struct of the DDL ``fields`` plus an ``hourly`` variant.

    With ``as_list``, parse an array of such structs. The result is null unless ``text`` is exactly
    one complete JSON object, or one array of objects. If ``hourly`` has duplicate keys, the last
    value is used.
    """
    parsed = _parse_json_strict(text, ", ".join([*fields, "hourly variant"]), as_list)

    # A variant accepts an ``hourly`` of any shape but rejects duplicate keys; a struct does the
    # opposite. Fall back to the struct schema only when parsing as a variant fails.
    hourly_fields = ", ".join(
        f"{name} variant" for name in ["time", *(m.source for m in metrics)]
    )
    fallback = _parse_json_strict(
        text, ", ".join([*fields, f"hourly struct<{hourly_fields}>"]), as_list
    )
    converted = F.transform(
        fallback if as_list else F.array(fallback),
        lambda payload: payload.withField(
            "hourly", F.to_variant_object(payload["hourly"])
        ),
    )
    return F.coalesce(parsed, converted if as_list else converted[0])


def _parse_json_strict(text: Column, fields: str, as_list: bool) -> Column:
    """Parse a single JSON value, returning null if there is trailing content.

    Spark stops after the first value and ignores the rest. To detect trailing content, the text is
    wrapped in a two-element array whose second element is a sentinel holding the text's hash. The
    sentinel is parsed at that position only if the text contains exactly one value.
    """
    checksum = F.xxhash64(text).cast("string")
    item_type = f"struct<{fields}, seal string>"
    sentinel_prefix = ',{"seal":"'
    sentinel_suffix = '"}]}'
    if as_list:
        item_type = f"array<{item_type}>"
        sentinel_prefix = ',[{"seal":"'
        sentinel_suffix = '"}]]}'
    wrapped = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(sentinel_prefix),
        checksum,
        F.lit(sentinel_suffix),
    )
    parsed = F.from_json(
        wrapped, f"items array<{item_type}>, damage string", _JSON_OPTIONS
    )

    def extract_if_valid(result: Column) -> Column:
        value = F.get(result["items"], 0)
        sentinel = F.get(result["items"], 1)
        is_well_formed = result["damage"].isNull()
        if as_list:
            sentinel = F.get(sentinel, 0)
            is_well_formed &= F.forall(value, lambda element: element.isNotNull())
        return F.when(is_well_formed & (sentinel["seal"] == checksum), value)

    # Binding the result to a lambda argument makes Spark parse once, not once per reference.
    return F.transform(F.array(parsed), extract_if_valid)[0]


def hourly_times(hourly: Column) -> Column:
    """Extract the ``time`` array from an ``hourly`` variant; null if it is missing."""
    return F.try_variant_get(hourly, "$.time", "array<string>")


def cast_hourly(hourly: Column, metrics: Sequence[Metric] = METRICS) -> Column:
    """Cast an ``hourly`` variant to a struct of typed arrays.

    Numbers and numeric strings keep their value, booleans become 1 or 0, and the rest becomes null.
    """
    return F.struct(
        hourly_times(hourly).alias("time"),
        *(
            F.try_variant_get(hourly, f"$.{metric.source}", "array<double>").alias(
                metric.source
            )
            for metric in metrics
        ),
    )


def has_non_numeric_value(
    hourly: Column, metrics: Sequence[Metric] = METRICS
) -> Column:
    """Check whether any hour in an ``hourly`` variant has a non-numeric string such as ``n/a``."""
    num_hours = F.coalesce(F.array_size(hourly_times(hourly)), F.lit(0))

    def is_non_numeric_string(value: Column) -> Column:
        return (F.schema_of_variant(value) == "STRING") & ~F.to_json(value).rlike(
            _NUMERIC_STRING_PATTERN
        )

    def has_non_numeric_at(path: str) -> Column:
        # Most arrays contain no strings, so short-circuit to skip the per-element check.
        has_strings = F.try_variant_get(hourly, path, "string").contains('"')
        values = F.slice(
            F.try_variant_get(hourly, path, "array<variant>"), 1, num_hours
        )
        return has_strings & F.exists(values, is_non_numeric_string)

    found = reduce(
        or_, (has_non_numeric_at(f"$.{metric.source}") for metric in metrics)
    )
    return F.coalesce(found, F.lit(False))
