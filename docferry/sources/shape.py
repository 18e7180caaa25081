"""The schema manifest, which records a collection's merged schema and partition columns.

The manifest is a small file stored with the data. It saves readers from opening every footer to merge
schemas, and it preserves the types and positions of partition columns, which directory names lose.
"""

from __future__ import annotations

import dataclasses
import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from docferry.errors import SchemaConflictError
from docferry.frames import column, has_case_collisions, select_columns

SCHEMA_MANIFEST_FILE = "_shape.json"

# Line-delimited formats can also be read and written as plain text.
_INTERCHANGEABLE_FORMATS = ({"json", "text"}, {"csv", "text"})

# Types that Spark's readers widen automatically, each chain ordered from narrowest to widest.
_TYPE_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)

# Spark writes '' and its null placeholder to the null partition. Escaping with a trailing '~' keeps them distinct.
_NULL_PARTITION_PATTERN = r"\A((?:__HIVE_DEFAULT_PARTITION__)?~*)"


@dataclasses.dataclass(frozen=True)
class CollectionSchema:
    """A collection's schema and partition columns (``layout``).

    It only describes files whose names start with ``file_prefix``. Any other file was written by another tool.
    """

    schema: StructType
    layout: tuple[str, ...] = ()
    file_prefix: str = dataclasses.field(
        default_factory=lambda: f"part-{uuid.uuid4().hex[:8]}"
    )

    @classmethod
    def from_json(cls, text: str, file_format: str) -> CollectionSchema:
        """Parse a schema manifest, checking that its format is compatible with ``file_format``."""
        manifest = json.loads(text)
        formats = {manifest["format"], file_format}
        if len(formats) > 1 and formats not in _INTERCHANGEABLE_FORMATS:
            raise SchemaConflictError(
                f"The collection is stored as {manifest['format']}, and not as {file_format}."
            )
        collection_schema = cls(
            StructType.fromJson(manifest["schema"]), tuple(manifest["layout"])
        )
        return dataclasses.replace(
            collection_schema, file_prefix=manifest.get("filePrefix", "part-noted")
        )

    def to_json(self, file_format: str) -> str:
        """Serialize to a JSON schema manifest."""
        file_metadata = {"format": file_format, "filePrefix": self.file_prefix}
        return json.dumps(
            {**file_metadata, "schema": self.schema.jsonValue(), "layout": self.layout}
        )

    def widened(self, incoming: StructType, case_sensitive: bool) -> CollectionSchema:
        """Merge in the incoming schema. Columns that differ only by case are rejected unless ``case_sensitive``."""
        schema = _merge_types(self.schema, incoming, "")
        if case_sensitive:
            return CollectionSchema(schema, self.layout, self.file_prefix)
        if has_case_collisions(schema.names):
            raise SchemaConflictError(
                "Some columns differ only by case, which needs spark.sql.caseSensitive."
            )
        canonical_names = {name.lower(): name for name in schema.names}
        return CollectionSchema(
            schema,
            tuple(canonical_names.get(name.lower(), name) for name in self.layout),
            self.file_prefix,
        )

    @property
    def file_schema(self) -> StructType:
        """The physical schema. ``NullType`` columns are omitted where possible so they can take any type later."""
        typed_fields = [field for field in self.schema if field.dataType != NullType()]
        return (
            StructType(typed_fields)
            if any(field.name not in self.layout for field in typed_fields)
            else self.schema
        )

    def to_files(self, df: DataFrame) -> DataFrame:
        """Prepare rows for writing: drop untyped columns, add missing partition columns and escape partition values."""
        file_schema = self.file_schema
        retained_columns = [
            field.name
            for field in df.schema
            if field.dataType != NullType() or field.name in file_schema.names
        ]
        null_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in file_schema
            if (field.name in self.layout and field.name not in retained_columns)
            or (
                field.name in retained_columns
                and df.schema[field.name].dataType == NullType()
            )
        }
        if len(retained_columns) < len(df.columns):
            df = select_columns(df, retained_columns)
        if null_columns:
            df = df.withColumns(null_columns)
        return self._rename_folders(df, _NULL_PARTITION_PATTERN + r"\z", "$1~")

    def from_files(self, raw_df: DataFrame) -> DataFrame:
        """Reverse ``to_files``. Columns that are not in the collection schema are kept at the end."""
        df = self._rename_folders(raw_df, _NULL_PARTITION_PATTERN + r"~\z", "$1")
        if missing_fields := [
            field for field in self.schema if field.name not in raw_df.columns
        ]:
            df = df.select(
                "*",
                *[
                    F.lit(None).alias(f.name, metadata=f.metadata)
                    for f in missing_fields
                ],
            )
        column_order = list(dict.fromkeys([*self.schema.names, *raw_df.columns]))
        return (
            df if column_order == raw_df.columns else select_columns(df, column_order)
        )

    def _rename_folders(
        self, df: DataFrame, pattern: str, replacement: str
    ) -> DataFrame:
        for field in self.schema:
            if field.name in self.layout and isinstance(field.dataType, StringType):
                partition_value = F.regexp_replace(
                    column(field.name), pattern, replacement
                )
                df = df.withColumn(
                    field.name,
                    partition_value.alias(field.name, metadata=field.metadata),
                )
        return df


def _merge_types(existing: DataType, incoming: DataType, path: str) -> DataType:
    match existing, incoming:
        case StructType(), StructType():
            fields = {field.name: field for field in existing}
            for new in incoming:
                old = fields.get(new.name, new)
                merged_type = _merge_types(
                    old.dataType, new.dataType, f"{path}/{new.name}"
                )
                fields[new.name] = StructField(
                    new.name, merged_type, True, {**old.metadata, **new.metadata}
                )
            return StructType(list(fields.values()))
        case ArrayType(), ArrayType():
            return ArrayType(
                _merge_types(existing.elementType, incoming.elementType, f"{path}/[]")
            )
        case MapType(), MapType() if existing.keyType == incoming.keyType:
            return MapType(
                existing.keyType,
                _merge_types(existing.valueType, incoming.valueType, f"{path}/*"),
            )
        case DecimalType(), DecimalType():
            scale = max(existing.scale, incoming.scale)
            precision = scale + max(
                existing.precision - existing.scale, incoming.precision - incoming.scale
            )
            if precision <= 38:
                return DecimalType(precision, scale)
        case (NullType(), other) | (other, NullType()) if path.count("/") == 1:
            return other
    if existing == incoming:
        return existing
    for chain in _TYPE_WIDENING_CHAINS:
        if existing in chain and incoming in chain:
            return max(existing, incoming, key=chain.index)
    raise SchemaConflictError(
        f"Field {path[1:]} is stored as {existing.simpleString()} and cannot take {incoming.simpleString()}."
    )
