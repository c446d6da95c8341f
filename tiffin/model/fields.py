"""Types and helpers for declaring source schemas."""

from dataclasses import dataclass
from enum import Enum, auto

BATCH_DATE = "batch_date"
FOLDER_HOUR = "folder_hour"
FOLDER_TYPES = {BATCH_DATE: "date", FOLDER_HOUR: "timestamp_ntz"}


class FieldKind(Enum):
    """The logical type used to parse a raw value. WHOLE and REAL may arrive typed; the others are always strings."""

    TEXT = auto()
    WHOLE = auto()
    REAL = auto()
    NUMBER = auto()
    FLAG = auto()
    TIME = auto()


@dataclass(frozen=True)
class Field:
    """A column in a source schema.

    Attributes:
        stored_type: The Spark type of the column in the warehouse.
        required: Whether to reject rows where the value is null, and entire files that lack the column.
        kept: Whether the value is persisted to the warehouse or PII vault, rather than only validated.
        tracked: Whether a change creates a new SCD Type 2 version of the dimension member.
        personal: Whether the value is PII, which is written to the vault and never to the warehouse.
        parent: The source that this foreign key references.
        parent_enforced: Whether a load may defer the row until the referenced parent row exists.
        max_length: The maximum length in characters allowed by downstream consumers.
    """

    name: str
    kind: FieldKind
    stored_type: str
    required: bool = True
    kept: bool = True
    tracked: bool = False
    personal: bool = False
    parent: str | None = None
    parent_enforced: bool = False
    max_length: int | None = None

    @property
    def delivered_type(self) -> str:
        return {FieldKind.WHOLE: "bigint", FieldKind.REAL: "double"}.get(
            self.kind, "string"
        )

    @property
    def is_decimal(self) -> bool:
        return self.kind in (FieldKind.REAL, FieldKind.NUMBER)


def text(name: str, max_length: int | None = None, **kwargs) -> Field:
    return Field(name, FieldKind.TEXT, "string", max_length=max_length, **kwargs)


def whole(name: str, **kwargs) -> Field:
    return Field(name, FieldKind.WHOLE, "bigint", **kwargs)


def decimal_field(name: str, precision: int, scale: int, **kwargs) -> Field:
    return Field(name, FieldKind.REAL, f"decimal({precision},{scale})", **kwargs)


def money_field(name: str, **kwargs) -> Field:
    return decimal_field(name, 12, 2, **kwargs)


def number(name: str, precision: int, scale: int, **kwargs) -> Field:
    return Field(name, FieldKind.NUMBER, f"decimal({precision},{scale})", **kwargs)


def boolean_field(name: str, **kwargs) -> Field:
    return Field(name, FieldKind.FLAG, "boolean", **kwargs)


def moment(name: str, **kwargs) -> Field:
    return Field(name, FieldKind.TIME, "timestamp_ntz", **kwargs)


def day(name: str, **kwargs) -> Field:
    return Field(name, FieldKind.TIME, "date", **kwargs)


@dataclass(frozen=True)
class Source:
    """The schema and metadata of a source file. The first field is the primary key.

    Attributes:
        file_name: The file name used by upstream systems; the part before the dot is the source name.
        entity: The entity that each row represents, used to name its table and surrogate key.
        folder: The column identifying the batch that a row arrived in: BATCH_DATE or FOLDER_HOUR.
    """

    file_name: str
    entity: str
    folder: str
    fields: tuple[Field, ...]

    @property
    def name(self) -> str:
        return self.file_name.partition(".")[0]

    @property
    def file_format(self) -> str:
        return self.file_name.partition(".")[2]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def surrogate_key(self) -> str:
        return f"{self.entity}_sk"

    @property
    def arrival_order(self) -> list[str]:
        return [self.folder, "seq_no"]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def attributes(self) -> list[Field]:
        """The non-key fields stored in the warehouse, excluding PII."""
        return [field for field in self.fields[1:] if field.kept and not field.personal]

    @property
    def tracked(self) -> list[Field]:
        return [field for field in self.fields if field.tracked]

    @property
    def personal(self) -> list[Field]:
        return [field for field in self.fields if field.personal]

    @property
    def personal_columns(self) -> list[str]:
        return [field.name for field in self.personal]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def enforced_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent_enforced]

    @property
    def is_versioned(self) -> bool:
        return bool(self.tracked)

    @property
    def delivered_schema(self) -> str:
        """The DDL schema of typed input: the sequence number and folder column, followed by the source fields."""
        fields = ", ".join(
            f"{field.name} {field.delivered_type}" for field in self.fields
        )
        return f"seq_no bigint, {self.folder} {FOLDER_TYPES[self.folder]}, {fields}"
