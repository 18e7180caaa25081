"""Compact row hashes for comparing datasets without shuffling full rows.

Two rows have the same digest exactly when they would serialize to the same JSON document with sorted columns:

* columns are matched by name, and a missing column is treated as null;
* integer width is ignored, NaN equals NaN, and 0.0 differs from -0.0;
* timestamps are compared at millisecond precision by default, since that is all document stores retain.

Values are hashed directly, which is several times cheaper than serializing them. Only columns whose types
differ between the datasets are hashed as JSON, so that a date still equals its stored string representation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from docferry.frames import quoted

_DIRECTLY_HASHABLE_TYPES = (
    BinaryType | BooleanType | DateType | DecimalType | StringType
)

_MILLISECOND_JSON_OPTIONS = "map('timeZone', 'UTC')"
_MICROSECOND_JSON_OPTIONS = r"""map(
    'timeZone', 'UTC',
    'timestampFormat', 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSSXXX',
    'timestampNTZFormat', 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSS'
)"""


@dataclass(frozen=True)
class RowDigests:
    """Builds digest expressions that are comparable across a set of datasets."""

    names: tuple[str, ...]
    of_mixed_type: frozenset[str]
    microseconds: bool

    @classmethod
    def across(
        cls, schemas: Iterable[Sequence[StructField]], microseconds: bool = False
    ) -> RowDigests:
        column_types: dict[str, set[str]] = {}
        for field in (
            field
            for fields in schemas
            for field in fields
            if field.dataType != NullType()
        ):
            type_name = (
                "bigint"
                if isinstance(field.dataType, IntegralType)
                else field.dataType.simpleString()
            )
            column_types.setdefault(field.name, set()).add(type_name)
        return cls(
            tuple(sorted(column_types)),
            frozenset(name for name in column_types if len(column_types[name]) > 1),
            microseconds,
        )

    def of_row(self, schema: StructType) -> Column:
        """Return a 16-byte row digest. The probability of any collision among 10^12 distinct rows is about 10^-15.

        This only covers accidental collisions. For adversarial input, use ``row_fingerprint``.
        """
        return combine_digest_halves(*self.halves(schema))

    def halves(self, schema: StructType) -> list[str]:
        """Return SQL for the two bigint halves of ``of_row``. Spark groups by bigints faster than by binary."""
        hash_inputs = [
            expr for name in self.names for expr in self._column_parts(schema, name)
        ]
        return [f"xxhash64({', '.join([seed, *hash_inputs])})" for seed in "12"]

    def of_column(self, schema: StructType, name: str) -> Column:
        """Return a bigint hash of one column, with the same equality semantics as ``of_row``."""
        return F.expr(f"xxhash64({', '.join(self._column_parts(schema, name))})")

    def _column_parts(self, schema: StructType, name: str) -> list[str]:
        if name not in schema.names or schema[name].dataType == NullType():
            return ["true"]
        if name in self.of_mixed_type:
            return [f"{quoted(name)} IS NULL", self._as_json(quoted(name))]
        return self._parts(quoted(name), schema[name].dataType)

    def _parts(self, value: str, data_type: DataType) -> list[str]:
        """Return SQL for a value's hash inputs. Spark's hash ignores nulls and lengths, and treats -0.0 as 0.0."""
        match data_type:
            case IntegralType():
                hash_inputs = [f"bigint({value})"]
            case FloatType() | DoubleType():
                hash_inputs = [value, f"if({value} = 0, string({value}), NULL)"]
            case TimestampType() | TimestampNTZType() if self.microseconds:
                hash_inputs = [value]
            case TimestampType():
                hash_inputs = [f"unix_millis({value})"]
            case StructType():
                hash_inputs = [
                    expr
                    for f in data_type
                    for expr in self._parts(f"{value}.{quoted(f.name)}", f.dataType)
                ]
            case ArrayType():
                element_sql = ", ".join(self._parts("element", data_type.elementType))
                hash_inputs = [
                    f"array_size({value})",
                    f"transform({value}, element -> struct({element_sql}))",
                ]
            case _:
                hash_inputs = [
                    (
                        value
                        if isinstance(data_type, _DIRECTLY_HASHABLE_TYPES)
                        else self._as_json(value)
                    )
                ]
        return [f"{value} IS NULL", *hash_inputs]

    def _as_json(self, value: str) -> str:
        options = (
            _MICROSECOND_JSON_OPTIONS
            if self.microseconds
            else _MILLISECOND_JSON_OPTIONS
        )
        return f"if({value} IS NULL, NULL, to_json(array({value}), {options}))"


def combine_digest_halves(first_half: str, second_half: str) -> Column:
    """Combine the two SQL expressions from ``RowDigests.halves`` into a row digest."""
    return F.expr(f"unhex(hex({first_half}) || hex({second_half}))")
