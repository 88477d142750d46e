"""Read raw Parquet or CSV feeds with their declared schemas."""

from __future__ import annotations

import threading
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatebook.concurrency import map_concurrently
from gatebook.sources import footers, schemas, storage
from gatebook.sources.exports import CSV_OPTIONS

FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class FeedReader:
    """Reader for feeds stored as ``<name>.parquet`` or ``<name>.csv`` files or directories.

    Set ``multiline`` if quoted CSV fields contain line breaks. Such files are not splittable,
    so deliver them as many part files.
    """

    spark: SparkSession
    folder: str
    multiline: bool = False
    _checked: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def location(self, name: str) -> str:
        """Return the path of a feed, preferring Parquet to CSV."""
        for suffix in FORMATS:
            path = f"{self.folder}/{name}.{suffix}"
            if storage.exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"Neither {name}.parquet nor {name}.csv is in {self.folder}"
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Read a feed with its declared schema, raising if a required column is missing."""
        path = self.location(name)
        if path.endswith(".csv"):
            return self._read_csv(name, path)
        # List files before validating, so a file that arrives in between is never read unvalidated.
        df = self.spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(path)
        if name not in self._checked:
            self.require_columns(name)
        return df

    def snapshot(self) -> FeedSnapshot:
        """Return a reader that caches file listings, giving a job a stable view of each feed."""
        return FeedSnapshot(self.spark, self.folder, self.multiline)

    def read(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several feeds concurrently and return them keyed by name."""
        return dict(
            map_concurrently(self.spark, lambda name: (name, self[name]), names)
        )

    def _csv_reader(self) -> DataFrameReader:
        return self.spark.read.options(**CSV_OPTIONS, multiLine=self.multiline)

    def require_columns(self, name: str) -> None:
        """Raise ValueError if a feed is missing required columns.

        Reading Parquet with an explicit schema silently fills missing columns with nulls, so
        every Parquet file is validated.
        """
        path = self.location(name)
        if path.endswith(".csv"):
            self._csv_header(name, path)
            return
        load_time_columns = (
            [schemas.LOADED_AT] if name in schemas.REDELIVERED_FEEDS else []
        )
        required_schema = StructType(
            [
                schemas.RAW_SCHEMAS[name][column]
                for column in [*_get_expected_columns(name), *load_time_columns]
            ]
        )
        _raise_if_missing_columns(
            path, footers.find_missing_columns(self.spark, path, required_schema)
        )
        self._checked.add(name)

    def _csv_header(self, name: str, path: str) -> list[str]:
        header = self._csv_reader().csv(path).columns
        _raise_if_missing_columns(
            path,
            [column for column in _get_expected_columns(name) if column not in header],
        )
        return header

    def _read_csv(self, name: str, path: str) -> DataFrame:
        """Read a CSV feed by header name. Empty fields are null; malformed rows fail the read."""
        declared_types = {
            column.name: column.dataType for column in schemas.RAW_SCHEMAS[name]
        }
        header = self._csv_header(name, path)
        missing_columns = [column for column in declared_types if column not in header]
        file_schema = schemas.columns(
            **{column: declared_types.get(column, schemas.TEXT) for column in header}
        )
        df = self._csv_reader().schema(file_schema).csv(path)
        select_exprs = [
            (
                F.lit(None).cast(data_type).alias(column)
                if column in missing_columns
                else F.col(column)
            )
            for column, data_type in declared_types.items()
        ]
        if schemas.LOADED_AT in missing_columns:
            # One task reads each split sequentially, so these three fields recover the row order.
            row_position = F.struct(
                "_metadata.file_path",
                "_metadata.file_block_start",
                F.monotonically_increasing_id().alias("row"),
            )
            select_exprs.append(row_position.alias(schemas.FILE_ORDER))
        return df.select(*select_exprs)

    def _files(self, names: Iterable[str]) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load([self.location(name) for name in names])

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a hash that changes when a file in these feeds is added, removed or rewritten."""
        metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return str(self._files(names).agg(metadata_hash).first()[0])

    def stored_bytes(self, name: str) -> int:
        """Return the total size of a feed's files in bytes."""
        return self._files([name]).agg(F.zeroifnull(F.sum("length"))).first()[0]


@dataclass(frozen=True)
class FeedSnapshot(FeedReader):
    """A reader that lists and validates each feed's files once, on first access.

    Every later step reads the same files, so raw row counts reconcile with the cleaned data.
    """

    _listed: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )
    _locks: dict[str, threading.Lock] = field(
        default_factory=dict, repr=False, compare=False
    )

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._listed:
                self._listed[name] = super().__getitem__(name)
            return self._listed[name]

    def snapshot(self) -> FeedSnapshot:
        return self


def _get_expected_columns(name: str) -> list[str]:
    return [
        column
        for column in schemas.RAW_SCHEMAS[name].names
        if column not in schemas.OPTIONAL_COLUMNS
    ]


def _raise_if_missing_columns(path: str, missing_columns: list[str]) -> None:
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
