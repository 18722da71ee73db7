"""A merge-on-read table stored as Parquet change directories, with compaction as a separate step."""

import uuid
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, desc, lit, rank
from pyspark.sql.types import StructType

from tillroll.schema import to_struct_type
from tillroll.sources.files import Folder
from tillroll.sources.partitions import (
    glob_any_of,
    read_partitions,
    read_partitions_or_empty,
    write_partitioned,
)

HighWaterMark = int | str | None
MergeFunction = Callable[[DataFrame], DataFrame]

# Number of same-tier directories compacted into one of the next tier. Tiering keeps write amplification low.
MERGED_AT_ONCE = 8

_MANIFEST_FILE = "_current.json"
_COMPACTED_VERSION = -1


def upsert_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps only the rows from the latest change for each key."""
    recency_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("change_no")))
    return (
        lambda rows: rows.withColumn("age", recency_rank).filter("age = 1").drop("age")
    )


class ChangeTable:
    """A table stored in `<path>/change=<name>/`, with a high-water mark that tracks the input processed so far.

    Each commit writes only its own rows to a new directory, then replaces the manifest of active directories.
    Data and high-water mark are therefore committed atomically, and a job that fails earlier has no effect. Data files
    are never modified or deleted, so readers get snapshot isolation. Only one writer at a time is supported.

    `fold` merges any consecutive changes into equivalent rows. If `part` is given, each change is partitioned by it and
    sorted by `order`, so partitions can be read individually; `part` must have bounded cardinality.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold: MergeFunction = lambda rows: rows,
        part: Column | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self._fold = fold
        self._part = part
        self._order = order
        manifest = Folder(spark, path).read_note(_MANIFEST_FILE)
        self.mark: HighWaterMark = manifest.get("mark")
        self._changes: int = manifest.get("changes", 0)
        self._tiers: dict[str, int] = manifest.get("folders", {})

    @property
    def exists(self) -> bool:
        return bool(self._changes)

    def read(self) -> DataFrame:
        return self._fold(self.changes()).select(self.schema.names)

    def changes(self, near: DataFrame | None = None) -> DataFrame:
        """Return unmerged rows with their `change_no`. If `near` is given, read only the partitions its rows map to."""
        return self._stored(
            list(self._tiers),
            None if near is None else near.agg(collect_set(self._part)).first()[0],
        )

    def has_reached(self, mark: HighWaterMark) -> bool:
        return None not in (mark, self.mark) and mark <= self.mark

    def append(self, rows: DataFrame, mark: HighWaterMark = None) -> Self:
        """Append a change, skipping it if its high-water mark has already been reached."""
        if not self.has_reached(mark):
            self._commit(rows, self._tiers, 0, mark)
        return self

    def replace(self, rows: DataFrame, mark: HighWaterMark = None) -> None:
        """Overwrite the table with `rows`. `tidy` never rewrites them; use `replace(read())` for a full compaction."""
        self._commit(rows, {}, _COMPACTED_VERSION, mark)

    def tidy(self) -> None:
        """Compact the latest directories once enough share a tier, keeping the directory count logarithmic."""
        while len(latest_dirs := list(self._tiers)[-MERGED_AT_ONCE:]) == MERGED_AT_ONCE:
            if (tier := self._tiers[latest_dirs[0]]) != self._tiers[latest_dirs[-1]]:
                return
            retained_tiers = dict(list(self._tiers.items())[:-MERGED_AT_ONCE])
            self._commit(
                self._fold(self._stored(latest_dirs)), retained_tiers, tier + 1, None
            )

    def superseded(self) -> list[str]:
        """List directories not in the manifest. They are safe to delete once no older reader or writer is running."""
        names = {
            name.removeprefix("change=")
            for name in Folder(self.spark, self.path).names("change=*")
        }
        return [
            f"{self.path}/change={name}" for name in sorted(names - self._tiers.keys())
        ]

    def _stored(self, names: list[str], partitions: list | None = None) -> DataFrame:
        schema = StructType([*self.schema]).add("change_no", "long")
        if self._part is None:
            return read_partitions(
                self.spark, self.path, [f"change={name}" for name in names], schema
            )
        part_glob = "*" if partitions is None else glob_any_of(map(str, partitions))
        return read_partitions_or_empty(
            self.spark,
            self.path,
            f"change={glob_any_of(names)}/part={part_glob}",
            schema,
        )

    def _commit(
        self,
        rows: DataFrame,
        retained_tiers: dict[str, int],
        tier: int,
        mark: HighWaterMark,
    ) -> None:
        change_no = self._changes + 1
        name = f"{change_no:08}-{uuid.uuid4().hex[:8]}"
        rows = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        rows = rows.withColumn("change_no", lit(change_no).cast("long"))
        change_dir = f"{self.path}/change={name}"
        if self._part is None:
            rows.write.parquet(change_dir)
        else:
            write_partitioned(rows, change_dir, {"part": self._part}, order=self._order)

        mark = self.mark if mark is None else mark
        tiers = retained_tiers | {name: tier}
        Folder(self.spark, self.path).write_note(
            _MANIFEST_FILE, {"mark": mark, "changes": change_no, "folders": tiers}
        )
        self.mark, self._changes, self._tiers = mark, change_no, tiers
