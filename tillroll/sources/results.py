"""Report storage: one database per site, named <site>ResultsDB, with one collection per report."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    struct,
    substring_index,
    to_json,
    when,
)

from tillroll.runtime import cached, materialize
from tillroll.schema import to_struct_type
from tillroll.sources.files import Folder
from tillroll.sources.partitions import (
    glob_any_of,
    read_partitions_or_empty,
    site_partition,
    site_glob,
    write_partitioned,
)

RESULTS_DB_SUFFIX = "ResultsDB"

Collections = Mapping[str, DataFrame]

_REBUILT_MANIFEST_FILE = "_rebuilt.json"
_PLAIN_DATE_PATTERN = "[0-9-]+"


class ResultsStore(Protocol):
    """Storage interface for report rows, keyed by collection name. Every row must have a `site_id`."""

    def append(self, collections: Collections) -> None:
        """Append the rows to their sites' collections."""

    def overwrite(self, collections: Collections, sites: DataFrame) -> None:
        """Overwrite the given collections for the given sites, leaving all other data unchanged."""

    def replace_date(self, collections: Collections, date: str) -> None:
        """Overwrite one business date in the given collections, leaving other dates unchanged."""

    def read(self, collection: str, schema: str) -> DataFrame:
        """Read a collection across all sites that have it."""

    def read_together(self, collections: Sequence[str], schema: str) -> DataFrame:
        """Read the union of several collections, adding a `collection` column. Missing fields are null."""


@dataclass(frozen=True)
class FolderStore:
    """A results store backed by JSON Lines files in `<root>/results_db=<site>ResultsDB/collection=<name>/`.

    Documents need no common schema, so a single distributed write covers all sites and collections.
    As with any directory that Spark appends to, concurrent writes are not supported.

    Once replaced, a business date is stored in `collection=<name>@<date>/` and recorded in a manifest in the root.
    Its remaining rows in the main partition are stale: reads skip them, and an overwrite drops them.
    Replacing a date therefore rewrites only that date, while regular runs need no per-date partitions.

    If `site` is set, reads and date replacements are scoped to that site.
    """

    spark: SparkSession
    root: str
    site: str | None = None

    def append(self, collections: Collections) -> None:
        self._write(_to_json_documents(collections, self._rebuilt()), "append")

    def overwrite(self, collections: Collections, sites: DataFrame) -> None:
        self._replace(
            _to_json_documents(collections, self._rebuilt()),
            _collection_globs(collections),
            sites,
        )

    def replace_date(self, collections: Collections, date: str) -> None:
        rebuilt = self._rebuilt() | {
            f"{name}@{_encode_date(date)}/{self.site or ''}" for name in collections
        }
        self._replace(
            _to_json_documents(collections, rebuilt),
            [f"{name}@{_encode_date(date)}" for name in collections],
        )
        Folder(self.spark, self.root).write_note(
            _REBUILT_MANIFEST_FILE, {"dates": sorted(rebuilt)}
        )

    def read(self, collection: str, schema: str) -> DataFrame:
        return self.read_together([collection], schema).drop("collection")

    def read_together(self, collections: Sequence[str], schema: str) -> DataFrame:
        if not (rebuilt := self._rebuilt()):
            return self._stored(collections, schema)
        columns = to_struct_type(schema).names
        extra_fields = [
            f"{name} string" for name in ("site_id", "Date") if name not in columns
        ]
        collection = substring_index("collection", "@", 1)
        stored_df = self._stored(
            _collection_globs(collections), ", ".join([schema, *extra_fields])
        )
        current_df = stored_df.filter(
            col("collection") == _collection_partition(collection, rebuilt)
        )
        return current_df.select(*columns, collection.alias("collection"))

    def read_replaced(
        self, collections: Sequence[str], schema: str, date: str
    ) -> DataFrame:
        """Like `read_together`, but read a single replaced date without scanning files for other dates."""
        stored_df = self._stored(
            [f"{name}@{_encode_date(date)}" for name in collections], schema
        )
        return stored_df.withColumn("collection", substring_index("collection", "@", 1))

    def _rebuilt(self) -> set[str]:
        """Return the manifest entries, `<collection>@<date>/<site>`. An empty site means all sites."""
        return set(
            Folder(self.spark, self.root)
            .read_note(_REBUILT_MANIFEST_FILE)
            .get("dates", ())
        )

    def _pattern(self, partitions: Iterable[str]) -> str:
        return f"results_db={site_glob(self.site)}{RESULTS_DB_SUFFIX}/collection={glob_any_of(partitions)}"

    def _stored(self, partitions: Iterable[str], schema: str) -> DataFrame:
        return read_partitions_or_empty(
            self.spark,
            self.root,
            self._pattern(partitions),
            f"{schema}, collection string",
            "json",
        )

    def _replace(
        self,
        documents: DataFrame,
        partitions: Sequence[str],
        sites: DataFrame | None = None,
    ) -> None:
        if not Folder(self.spark, self.root).holds(self._pattern(partitions)):
            self._write(documents, "replace_folders")
            return
        existing_partitions = self._stored(partitions, "site_id string").distinct()
        with cached(documents):
            # Dynamic overwrite only replaces partitions that receive rows, so write a blank line to clear the others.
            stale_partitions = existing_partitions.subtract(
                documents.select(existing_partitions.columns).distinct()
            )
            if sites is not None:
                stale_partitions = stale_partitions.join(sites, "site_id", "left_semi")
            self._write(
                documents.unionByName(stale_partitions.withColumn("document", lit(""))),
                "replace_folders",
            )

    def _write(self, documents: DataFrame, mode: str) -> None:
        results_db = concat(site_partition(), lit(RESULTS_DB_SUFFIX)).alias(
            "results_db"
        )
        partition_cols = {name: col(name) for name in ("results_db", "collection")}
        write_partitioned(
            documents.select(results_db, "collection", "document"),
            self.root,
            partition_cols,
            mode,
            "text",
        )


def _collection_globs(collections: Iterable[str]) -> list[str]:
    return [name + suffix for name in collections for suffix in ("", "@*")]


def _encode_date(date: str) -> str:
    return (
        date
        if re.fullmatch(_PLAIN_DATE_PATTERN, date)
        else f"x{date.encode().hex().upper()}"
    )


def _collection_partition(collection: Column, rebuilt: set[str]) -> Column:
    """Return a row's `collection` partition value, based on its `site_id` and `Date`."""
    date = col("Date")
    encoded_date = when(date.rlike(rf"\A{_PLAIN_DATE_PATTERN}\z"), date).otherwise(
        concat(lit("x"), F.hex(date))
    )
    partition = concat(collection, lit("@"), encoded_date)
    all_sites_key = concat(partition, lit("/"))
    return when(
        all_sites_key.isin(rebuilt) | concat(all_sites_key, "site_id").isin(rebuilt),
        partition,
    ).otherwise(collection)


def _to_json_documents(collections: Collections, rebuilt: set[str]) -> DataFrame:
    def serialize_collection(name: str, df: DataFrame) -> DataFrame:
        partition = (
            _collection_partition(lit(name), rebuilt)
            if rebuilt and "Date" in df.columns
            else lit(name)
        )
        document = to_json(struct("*"), {"ignoreNullFields": "false"})
        return df.select(
            "site_id", partition.alias("collection"), document.alias("document")
        )

    return reduce(
        DataFrame.union,
        (serialize_collection(name, df) for name, df in collections.items()),
    )


@dataclass(frozen=True)
class DatabaseStore:
    """A single-site results store backed by a document database. Its Spark connector must be on the classpath."""

    spark: SparkSession
    site: str
    connector: str = "mongodb"
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, collections: Collections) -> None:
        self._write(collections, "append")

    def overwrite(self, collections: Collections, sites: DataFrame) -> None:
        if not sites.filter(col("site_id") == self.site).isEmpty():
            self._write(collections, "overwrite")

    def replace_date(self, collections: Collections, date: str) -> None:
        # A connector can only overwrite a whole collection, so materialize the retained rows first.
        for name, df in collections.items():
            retained_df = self.read(name, df.schema.toDDL()).filter(
                ~col("Date").eqNullSafe(date)
            )
            self._write({name: materialize(retained_df.unionByName(df))}, "overwrite")

    def read(self, collection: str, schema: str) -> DataFrame:
        return (
            self.spark.read.format(self.connector)
            .schema(schema)
            .options(**self._address(collection))
            .load()
        )

    def read_together(self, collections: Sequence[str], schema: str) -> DataFrame:
        dfs = [
            self.read(name, schema).withColumn("collection", lit(name))
            for name in collections
        ]
        return reduce(DataFrame.union, dfs)

    def _write(self, collections: Collections, mode: str) -> None:
        for name, df in collections.items():
            site_df = df.filter(col("site_id") == self.site)
            site_df.write.format(self.connector).mode(mode).options(
                **self._address(name)
            ).save()

    def _address(self, collection: str) -> dict[str, str]:
        database = self.site + RESULTS_DB_SUFFIX
        return {
            "writeConcern.w": "majority",
            **self.options,
            "database": database,
            "collection": collection,
        }
