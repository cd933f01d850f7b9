"""Classes for declaring table schemas: columns, defaults, keys and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Sentinel for a column that defaults to the timestamp of the run that writes the row.
RUN_TIME = "run time"


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        required: whether nulls are rejected.
        max_length: maximum string length in code points; longer values are rejected.
        default: SQL expression used when a writer omits the column, or ``RUN_TIME``.
        stored_as: a wider storage type, for a column into which the jobs write sums.
        derived: whether the jobs compute this column, so external input files may omit it.
    """

    name: str
    dtype: str
    required: bool = False
    max_length: int | None = None
    default: str = "NULL"
    stored_as: str | None = None
    derived: bool = False

    @property
    def stored_type(self) -> str:
        return self.stored_as or self.dtype


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        key: the primary key columns.
        faults: additional constraints, mapping each label to the SQL condition that violates it.
        dated_by: the time column used to partition the stored table by date.
        starts_empty: whether the table reads as empty before its first write. Any other table
            must exist, so that a mistyped path is not mistaken for a store with no rules.
        includes_archive: whether reads also return archived rows.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    faults: Mapping[str, str] = field(default_factory=dict)
    dated_by: str | None = None
    starts_empty: bool = False
    includes_archive: bool = False

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def input_schema(self) -> str:
        """The DDL schema of the table's input files."""
        return ", ".join(f"{column.name} {column.dtype}" for column in self.fields)

    @property
    def stored_schema(self) -> str:
        """The DDL schema of the table in the store."""
        return ", ".join(
            f"{column.name} {column.stored_type}" for column in self.fields
        )

    @property
    def quarantine(self) -> Table:
        """The quarantine table for rejected rows and their constraint violations."""
        quarantine_fields = (*self.fields, Field("violations", "string"))
        return Table(
            f"rejected_{self.name}", self.key, quarantine_fields, starts_empty=True
        )

    @property
    def load_record(self) -> Table:
        """The load history table, which holds a digest of every loaded or rejected row."""
        fields = unconstrained_fields(digest="binary", loaded="boolean")
        return Table(
            f"loads_of_{self.name}", ("digest", "loaded"), fields, starts_empty=True
        )

    @property
    def archive(self) -> Table:
        """The archive table for rows past their retention period."""
        name = f"archived_{self.name}"
        return replace(self, name=name, starts_empty=True, includes_archive=False)

    @property
    def with_archive(self) -> Table:
        """This table combined with its archive, for historical queries."""
        return replace(self, includes_archive=True)


def unconstrained_fields(**dtypes: str) -> tuple[Field, ...]:
    """Build fields with no constraints or defaults."""
    return tuple(Field(name, dtype) for name, dtype in dtypes.items())
