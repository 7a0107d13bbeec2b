"""Decode the project document feed, which contains one JSON object per record."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    substr,
    substring,
    transform,
    when,
)

from macrofolio.operators.frames import named_struct, with_computed_columns
from macrofolio.sources.schemas import LOAD_TIMESTAMP_COLUMN, RAW_PROJECTS

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Random marker that will not collide with document content.
_NUMBER_MARKER = f"m{uuid.uuid4().hex}m"


def _protect_numbers(body: Column) -> Column:
    """Wrap numbers in marked strings if the parser might reformat any (e.g. 1e3 to 1000.0)."""
    next_number_pattern = (
        rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*[,}}\]])'
    )
    needs_quoting = body.rlike(r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])")
    return when(
        needs_quoting,
        regexp_replace(body, next_number_pattern, f'$1"{_NUMBER_MARKER}$2"'),
    ).otherwise(body)


def _restore_numbers(text: Column) -> Column:
    restored = regexp_replace(text, f'"?{_NUMBER_MARKER}({_NUMBER_PATTERN})"?', "$1")
    return when(text.contains(_NUMBER_MARKER), restored).otherwise(text)


def decode_documents(documents: DataFrame) -> DataFrame:
    """Add ``fields``, an array of the project's string values in table column order.

    The array is null unless the body is exactly one JSON object.
    """
    # Spark's parser stops after the first value and ignores trailing content. Wrap the body in
    # two sentinel objects to check that it is exactly one value.
    sentinel = f'{{"{_NUMBER_MARKER}":true}}'
    wrapped = concat(
        lit(f'{{"items":[{sentinel},'),
        _protect_numbers(col("body")),
        lit(f",{sentinel}]}}"),
    )
    columns_ddl = ", ".join(f"{name} string" for name in RAW_PROJECTS.text_columns)
    schema = f"items array<struct<{columns_ddl}, {_NUMBER_MARKER} boolean>>, malformed string"
    parsed = with_computed_columns(
        documents, _parsed=from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )

    leading, document, trailing = (get("_parsed.items", i) for i in range(3))
    is_valid = (
        col("_parsed.malformed").isNull()
        & leading[_NUMBER_MARKER]
        & trailing[_NUMBER_MARKER]
    )
    values = array(*[document[name] for name in RAW_PROJECTS.text_columns])
    fields = when(is_valid & document.isNotNull(), transform(values, _restore_numbers))
    return with_computed_columns(parsed, fields=fields).drop("_parsed")


def landed_projects(decoded: DataFrame) -> DataFrame:
    """Return the successfully parsed documents as raw project rows, with their ``record_id``."""
    fields = col("fields")
    return decoded.filter(fields.isNotNull()).select(
        "record_id",
        *[fields[i].alias(name) for i, name in enumerate(RAW_PROJECTS.text_columns)],
        col("emitted_at").alias(LOAD_TIMESTAMP_COLUMN),
    )


def unreadable_documents(decoded: DataFrame) -> DataFrame:
    """Return the documents that failed to parse, in their original form."""
    return decoded.filter(col("fields").isNull()).drop("fields")


def with_field_types(documents: DataFrame) -> DataFrame:
    """Add ``field_types`` to valid documents, listing each top-level field and its JSON type.

    For duplicate keys, the last occurrence is used.
    """
    # "12" and 12 are indistinguishable once parsed as strings, so prefix every JSON string
    # (including keys) with "s". The first character of a value then identifies its type.
    tagged_json = regexp_replace("body", f'"({_STRING_PATTERN[1:]})', '"s$1')
    entries = reverse(map_entries(from_json(tagged_json, "map<string,string>")))
    keys = col("_entries.key")

    def infer_field_type(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return named_struct(field=substr(entry["key"], lit(2)), json_type=json_type)

    def is_last_occurrence(entry: Column, reverse_index: Column) -> Column:
        return array_position(keys, entry["key"]) == reverse_index + 1

    deduplicated_entries = F.filter("_entries", is_last_occurrence)
    return with_computed_columns(documents, _entries=entries).select(
        *documents.columns,
        transform(deduplicated_entries, infer_field_type).alias("field_types"),
    )
