"""Declarative description of a source table."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """One raw source: its name, its columns in export order and the key silver enforces.

    ``key`` is ``None`` for tables without one: silver then drops rows with any NULL and keeps each
    distinct row once. ``multiline`` tells the CSV reader that quoted values may hold line breaks.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...] | None = None
    multiline: bool = False

    def __post_init__(self) -> None:
        if self.key is not None:
            missing = [k for k in self.key if k not in self.columns]
            if missing:
                raise ValueError(f"{self.name}: key columns {missing} are not among its columns")

    @property
    def schema_ddl(self) -> str:
        """All-text schema in export order, as a DDL string."""
        return ", ".join(f"`{c}` string" for c in self.columns)
