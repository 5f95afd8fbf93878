"""Schema definitions for document collections and the relations between them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from enum import StrEnum


class FieldType(StrEnum):
    """The data type of a field. The three text types differ only in how they are searched."""

    LONG = "long"
    DOUBLE = "double"
    BOOLEAN = "boolean"
    YEAR = "year"
    KEYWORD = "keyword"
    STANDARD = "standard"
    ENGLISH = "english"

    @property
    def sql(self) -> str:
        """The Spark SQL type of a published value."""
        return _SQL_TYPES.get(self, "string")

    @property
    def is_text(self) -> bool:
        """Whether values are strings."""
        return self.sql == "string"

    @property
    def source_sql(self) -> str:
        """The Spark SQL type in source tables, which store years as integers."""
        return "bigint" if self is FieldType.YEAR else self.sql


_SQL_TYPES = {
    FieldType.LONG: "bigint",
    FieldType.DOUBLE: "double",
    FieldType.BOOLEAN: "boolean",
    FieldType.YEAR: "date",
}


@dataclass(frozen=True)
class Field:
    """A document field. A list field is null or holds distinct values in ascending order."""

    name: str
    type: FieldType
    is_list: bool = False

    @property
    def sql(self) -> str:
        """The Spark SQL type of the published column."""
        return f"array<{self.type.sql}>" if self.is_list else self.type.sql


def scalar_fields(**types: FieldType) -> tuple[Field, ...]:
    """Declare single-valued fields in the given order."""
    return tuple(Field(name, field_type) for name, field_type in types.items())


def list_fields(**types: FieldType) -> tuple[Field, ...]:
    """Declare multi-valued fields in the given order."""
    return tuple(
        Field(name, field_type, is_list=True) for name, field_type in types.items()
    )


@dataclass(frozen=True)
class CollectionSpec:
    """The mapping of a collection: its name, primary key and typed fields."""

    name: str
    key: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        """The field names, in schema order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema of the published collection as a DDL string."""
        return ", ".join(f"`{field.name}` {field.sql}" for field in self.fields)

    def only(self, names: Iterable[str]) -> CollectionSpec:
        """Return a copy of this spec with only the key and the given fields."""
        selected_names = {self.key, *names}
        if unknown_names := selected_names - set(self.names):
            raise ValueError(
                f"{self.name} has no field {', '.join(sorted(unknown_names))}"
            )
        return replace(
            self,
            fields=tuple(
                field for field in self.fields if field.name in selected_names
            ),
        )

    def without(self, names: Iterable[str]) -> CollectionSpec:
        """Return a copy of this spec without the given fields."""
        return self.only(set(self.names) - set(names))

    def to_dict(self) -> dict:
        """Convert this spec to a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> CollectionSpec:
        """Create a spec from the output of `to_dict`."""
        fields = (
            Field(f["name"], FieldType(f["type"]), f["is_list"]) for f in data["fields"]
        )
        return cls(data["name"], data["key"], tuple(fields))


@dataclass(frozen=True)
class Relation:
    """A relation that joins `left` and `right` documents where `left_key` equals `right_key`.

    One join key is the primary key of its collection; the other may be a list.
    """

    left: CollectionSpec
    left_key: str
    right: CollectionSpec
    right_key: str

    @property
    def name(self) -> str:
        """The left join key qualified by its collection, such as 'assays.tid'."""
        return f"{self.left.name}.{self.left_key}"

    @property
    def left_is_list(self) -> bool:
        """Whether the left join key is multi-valued."""
        return any(
            field.is_list for field in self.left.fields if field.name == self.left_key
        )

    def reversed(self) -> Relation:
        """Return this relation with its left and right sides swapped."""
        return Relation(self.right, self.right_key, self.left, self.left_key)
