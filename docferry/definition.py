"""Schema definitions: the declared fields of a collection, with their metadata and parsing options."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from docferry.errors import InvalidDefinitionError
from docferry.strict_json import decode_or_none

# Spark column type for each supported type name except decimal. Time-of-day values are stored as strings.
_COLUMN_TYPES = {
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "integer": IntegerType(),
    "long": LongType(),
    "string": StringType(),
    "time": StringType(),
    "timestamp": TimestampType(),
}


@dataclass(frozen=True)
class Field:
    """A field in a schema definition. The attributes from ``trim`` onward describe its string format."""

    name: str
    type: str
    column_type: DataType
    nullable: bool = True
    metadata: Mapping[str, Any] = field(default_factory=dict)
    trim: bool = False
    null_markers: tuple[str, ...] = ()
    true_markers: tuple[str, ...] = ()
    false_markers: tuple[str, ...] = ()
    formats: tuple[str, ...] = ()
    time_zone: str = "UTC"


SchemaDefinition = tuple[Field, ...]


def parse_definition(text: str | None) -> SchemaDefinition:
    """Parse a schema definition from a JSON array with one object per field."""
    entries = decode_or_none(text)
    if not isinstance(entries, list):
        raise InvalidDefinitionError("the schema definition is not a JSON array")
    return build_definition(entries)


def build_definition(entries: Sequence[Any]) -> SchemaDefinition:
    """Build a schema definition from one mapping per field, or raise an error listing all validation failures.

    Fields are identified by ``name`` only, because real schema files contain duplicate ids.
    """
    errors = [
        f"field {position} {error}"
        for position, entry in enumerate(entries, 1)
        if (error := _find_entry_error(entry))
    ]
    if not errors:
        name_counts = Counter(entry["name"] for entry in entries)
        errors = [
            f"the name {name!r} is used {count} times"
            for name, count in name_counts.items()
            if count > 1
        ]
    if errors:
        raise InvalidDefinitionError("; ".join(errors))
    return tuple(map(_build_field, entries))


def to_struct_type(definition: SchemaDefinition) -> StructType:
    """Convert a schema definition to a Spark schema."""
    return StructType(
        [
            StructField(f.name, f.column_type, f.nullable, dict(f.metadata))
            for f in definition
        ]
    )


def schema_to_entries(schema: StructType) -> list[dict[str, Any]]:
    """Convert a Spark schema to the field entries used by ``build_definition`` and schema files."""
    type_names = {
        data_type: name for name, data_type in _COLUMN_TYPES.items() if name != "time"
    }
    entries = []
    for column in schema:
        data_type = column.dataType
        if isinstance(data_type, DecimalType):
            type_spec = {
                "type": "decimal",
                "precision": data_type.precision,
                "scale": data_type.scale,
            }
        elif data_type in type_names:
            type_spec = {"type": type_names[data_type]}
        else:
            raise InvalidDefinitionError(
                f"{column.name} has type {data_type.simpleString()}, which cannot be declared"
            )
        entries.append(
            {
                "name": column.name,
                **type_spec,
                "nullable": column.nullable,
                "metadata": column.metadata,
            }
        )
    return entries


def _find_entry_error(entry: Any) -> str | None:
    if not isinstance(entry, Mapping):
        return "is not an object"
    if not isinstance(entry.get("name"), str):
        return "has no name"
    type_name = entry.get("type")
    precision = entry.get("precision")
    scale = entry.get("scale")
    if type_name != "decimal":
        return (
            None
            if isinstance(type_name, str) and type_name in _COLUMN_TYPES
            else "has no known type"
        )
    if (
        type(precision) is int
        and type(scale) is int
        and 1 <= precision <= 38
        and 0 <= scale <= precision
    ):
        return None
    return "needs a precision from 1 to 38 and a scale from 0 to that precision"


def _build_field(entry: Mapping[str, Any]) -> Field:
    def get_strings(key: str) -> tuple[str, ...]:
        values = entry.get(key)
        return (
            tuple(value for value in values if isinstance(value, str))
            if isinstance(values, list)
            else ()
        )

    type_name = entry["type"]
    time_zone = entry.get("timezoneId")
    is_decimal = type_name == "decimal"
    return Field(
        name=entry["name"],
        type=type_name,
        column_type=(
            DecimalType(entry["precision"], entry["scale"])
            if is_decimal
            else _COLUMN_TYPES[type_name]
        ),
        nullable=entry.get("nullable") is not False,
        metadata=_column_metadata(entry.get("metadata")),
        trim=entry.get("trim") is True,
        null_markers=get_strings("nullableValues"),
        true_markers=get_strings("trueValues"),
        false_markers=get_strings("falseValues"),
        formats=get_strings("formatters"),
        time_zone=time_zone if isinstance(time_zone, str) else "UTC",
    )


def _column_metadata(raw_metadata: Any) -> dict[str, Any]:
    """Keep only the metadata Spark supports: scalars, homogeneous scalar lists, and nested objects of those."""
    metadata = {}
    for key, value in raw_metadata.items() if isinstance(raw_metadata, Mapping) else ():
        elements = value if isinstance(value, list) else [value]
        if isinstance(value, Mapping):
            metadata[key] = _column_metadata(value)
        elif len(set(map(type, elements))) == 1 and all(map(_is_scalar, elements)):
            metadata[key] = value
    return metadata


def _is_scalar(value: Any) -> bool:
    if isinstance(value, int):
        return -(2**63) <= value < 2**63
    return math.isfinite(value) if isinstance(value, float) else isinstance(value, str)
