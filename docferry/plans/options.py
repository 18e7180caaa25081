"""Options handled by the stages themselves. All others are passed through to the collection's reader or writer."""

from __future__ import annotations

import enum
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ExtractOptions:
    """Options for an extract stage.

    * ``sourceFilter``: a SQL predicate on the source rows. Spark pushes it down, so a database or a
      Parquet reader evaluates as much of it as possible before returning rows.
    * ``documentColumn``: a column containing the documents as JSON strings, as in a raw export. It is
      replaced by the parsed fields, and rows without a document are dropped.
    * ``documentFields``: a comma-separated list of document fields to select. Avoids the full scan
      otherwise needed to discover them.
    * ``typeTags``: if ``true``, JSON values like ``{"$numberLong": "7"}`` are converted to the tagged type.
      Applies to ``documentColumn`` if set, otherwise to the lines of a collection in ``json`` format.
    """

    source_filter: str | None
    document_column: str | None
    document_fields: tuple[str, ...]
    type_tags: bool
    for_collection: Mapping[str, str] = field(repr=False)

    @classmethod
    def split(cls, options: Mapping[str, str]) -> ExtractOptions:
        remaining = dict(options)
        type_tags = _is_true(remaining.pop("typeTags", ""))
        if (
            type_tags
            and "documentColumn" not in remaining
            and remaining.get("format", "").lower() == "json"
        ):
            remaining["format"] = "text"
        return cls(
            source_filter=remaining.pop("sourceFilter", None),
            document_column=remaining.pop("documentColumn", None),
            document_fields=_split_names(remaining.pop("documentFields", "")),
            type_tags=type_tags,
            for_collection=remaining,
        )


class MatchAction(enum.Enum):
    """The action an upsert takes when an incoming id matches an existing document."""

    REPLACE = "replace"
    REPLACE_OLDER = "replaceOlder"
    MERGE = "merge"
    KEEP = "keep"
    REMOVE = "remove"


@dataclass(frozen=True)
class UpsertOptions:
    """Options that turn an append into an idempotent upsert or delete by id.

    * ``idField``: the id column. Rows with a null id are not loaded.
    * ``onMatch``: ``replace`` the entire existing document (the default); ``replaceOlder``, to replace it
      only if it sorts earlier by ``orderBy``; ``merge`` the non-null fields into it; ``keep`` it; or
      ``remove`` it. Every action except ``remove`` inserts unmatched documents.
    * ``orderBy``: comma-separated sort columns for deduplicating rows by id. ``keep`` takes the first
      row, and the other actions take the last.
    * ``mergeFields``: restricts ``merge`` to these columns.
    * ``rejectCollection``: a collection in the same database that receives the rows with a null id.
    * ``outcomeView``: a view to register, with each id and whether it ``matched``. Not produced for ``keep``.
    """

    key: str
    on_match: MatchAction
    order_by: tuple[str, ...]
    merge_fields: tuple[str, ...]
    reject_collection: str | None
    outcome_view: str | None


@dataclass(frozen=True)
class LoadOptions:
    """Options for a load stage: ``UpsertOptions``, plus ``typeTags`` to write type-tagged JSON values."""

    by_id: UpsertOptions | None
    type_tags: bool
    for_collection: Mapping[str, str] = field(repr=False)

    @classmethod
    def split(cls, options: Mapping[str, str]) -> LoadOptions:
        remaining, upsert_options = dict(options), None
        if "idField" in remaining:
            upsert_options = UpsertOptions(
                key=remaining.pop("idField"),
                on_match=MatchAction(remaining.pop("onMatch", "replace")),
                order_by=_split_names(remaining.pop("orderBy", "")),
                merge_fields=_split_names(remaining.pop("mergeFields", "")),
                reject_collection=remaining.pop("rejectCollection", None),
                outcome_view=remaining.pop("outcomeView", None),
            )
        return cls(upsert_options, _is_true(remaining.pop("typeTags", "")), remaining)


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(",")) if text else ()


def _is_true(text: str) -> bool:
    return text.lower() == "true"
