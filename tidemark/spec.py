"""Description of a keyed table: where it lives, what identifies a row and which version wins."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """A keyed, optionally partitioned table.

    ``keys`` identify a record within a partition; the table's identity is
    ``partition_by + keys``.  With ``unique_across_partitions`` the keys alone identify it, and a
    record whose partition value changes moves instead of being stored twice.  ``ordering`` decides which version of an identity wins (greatest
    value, nulls lowest), and ``tiebreak`` settles equal orderings (greatest wins, usually the
    source position such as Kafka partition and offset).  ``delete_when`` is a SQL predicate
    that marks a winning row as a delete; such rows are stored as tombstones and hidden on read.
    """

    name: str
    path: str
    keys: tuple[str, ...]
    ordering: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    tiebreak: tuple[str, ...] = ()
    delete_when: str | None = None
    unique_across_partitions: bool = False
    database: str = "default"
    catalog_name: str | None = None
    checkpoint: str | None = None
    options: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        for attr in ("keys", "ordering", "partition_by", "tiebreak"):
            value = getattr(self, attr)
            if isinstance(value, str):
                object.__setattr__(self, attr, (value,))
            else:
                object.__setattr__(self, attr, tuple(value))
        if not self.keys:
            raise ValueError(f"table {self.name!r} needs at least one key column")
        if not self.ordering:
            raise ValueError(f"table {self.name!r} needs an ordering column")

    @property
    def identity(self) -> tuple[str, ...]:
        """Columns that identify one stored row: partition columns, then keys."""
        if self.unique_across_partitions:
            return tuple(self.keys)
        return tuple(self.partition_by) + tuple(c for c in self.keys if c not in self.partition_by)

    @property
    def qualified_name(self) -> str:
        """``database.table`` with both parts quoted, usable in SQL and catalog calls."""
        return f"`{self.database}`.`{self.catalog_name or self.name}`"

    @property
    def storage_name(self) -> str:
        """Catalog name of the stored rows.

        A table with tombstones, or without partition columns (stored in hash buckets of its
        key), is stored under ``<name>_stored``; its own name is then a view without the storage
        columns that hides deleted rows.  Other tables are stored under their own name.
        """
        if self.delete_when or not self.partition_by:
            return f"`{self.database}`.`{self.catalog_name or self.name}_stored`"
        return self.qualified_name


def check_distinct_specs(specs) -> None:
    """Refuse two specs that would share a storage path or a checkpoint."""
    seen_paths: dict[str, str] = {}
    seen_checkpoints: dict[str, str] = {}
    for spec in specs:
        if spec.path in seen_paths:
            raise ValueError(f"tables {seen_paths[spec.path]!r} and {spec.name!r} share path {spec.path}")
        seen_paths[spec.path] = spec.name
        if spec.checkpoint:
            if spec.checkpoint in seen_checkpoints:
                raise ValueError(
                    f"tables {seen_checkpoints[spec.checkpoint]!r} and {spec.name!r} share checkpoint {spec.checkpoint}"
                )
            seen_checkpoints[spec.checkpoint] = spec.name
