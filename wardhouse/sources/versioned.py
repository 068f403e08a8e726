"""Versioned tables with atomic commits and time travel.

Each write goes to a new directory under ``data/``. It becomes visible only when a commit log entry
under ``_versions/`` lists that directory, along with the earlier ones that are still active. A job
that fails before committing leaves the table unchanged. Files are never overwritten or deleted.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wardhouse.operators.frames import conform_to_schema
from wardhouse.operators.layout import cluster_by_range, rebalance_partitions
from wardhouse.operators.merge import drop_superseded, with_superseding_version
from wardhouse.sources.csv_files import read_csv, write_csv
from wardhouse.sources.filesystem import Folder

logger = logging.getLogger(__name__)

CommitMetadata = Mapping[str, int | str]

# Hash keys make up most of a fact table's size. Zstandard halves these hex strings, which Snappy cannot compress.
PARQUET_CODEC = "zstd"

# The version that wrote a row. Stored only for rows written by or after an upsert.
_WRITTEN_BY = StructField("_written_by", IntegerType())


class VersionUnavailableError(LookupError):
    """The requested version does not exist or has expired."""


class CommitConflictError(RuntimeError):
    """A concurrent writer committed first. The change was not applied and can be retried.

    Simultaneous commits are detected only on file systems where a rename never overwrites, such as HDFS.
    """


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot. Version 0 represents a table that has not been created.

    ``parts`` lists the data directories or individual data files. ``upserts`` lists additional
    directories whose rows supersede all earlier rows with the same ``key``. ``marks`` is commit
    metadata supplied by jobs, such as a stream's last batch ID; later versions inherit it.
    """

    number: int = 0
    operation: str = ""
    committed_at: datetime = datetime.min
    schema: StructType = field(default_factory=StructType)
    file_format: str = "parquet"
    cluster_by: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    key: str = ""
    marks: CommitMetadata = field(default_factory=dict)

    def to_json(self) -> str:
        encoded = {
            "committed_at": self.committed_at.isoformat(),
            "schema": self.schema.jsonValue(),
        }
        return json.dumps(vars(self) | encoded)

    @classmethod
    def from_json(cls, text: str) -> "Version":
        fields = json.loads(text)
        fields["committed_at"] = datetime.fromisoformat(fields["committed_at"])
        fields["schema"] = StructType.fromJson(fields["schema"])
        return cls(**fields)


class VersionedTable:
    """A versioned table stored at ``path``. Designed for one writer at a time and any number of readers.

    Write methods accept ``at``, the commit timestamp (default: now, in UTC), and ``marks``, the commit metadata.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._has(1)

    def version(self, number: int) -> Version:
        """Return a version's metadata, which remains available after the version expires."""
        if not self._has(number):
            raise VersionUnavailableError(f"{self.path} has no version {number}")
        return Version.from_json(self._folder.read_text(_log_entry_path(number)))

    def current(self) -> Version:
        """Return the latest version, or version 0 if the table has not been created."""
        number = self._newest_number()
        return self.version(number) if number else Version()

    def history(self) -> Iterator[Version]:
        """Iterate over all versions, including expired ones, newest first."""
        return map(self.version, range(self._newest_number(), 0, -1))

    def oldest_retained(self) -> int:
        """Return the number of the oldest version that has not expired."""
        return (
            max(
                (int(name) for name in self._folder.list("_expired") if name.isdigit()),
                default=0,
            )
            + 1
        )

    def expire_through(self, number: int) -> None:
        """Expire all versions up to and including ``number``, making them unreadable."""
        if number >= self.current().number:
            raise ValueError("the current version cannot expire")
        if number >= self.oldest_retained():
            self._folder.create_text(f"_expired/{number}", "")

    def files(self, parts: Iterable[str]) -> set[str]:
        """Expand ``parts`` into individual data files."""
        files = set()
        for part in parts:
            if "/" in part:
                files.add(part)
            else:
                files.update(
                    f"{part}/{name}"
                    for name in self._folder.list(f"data/{part}")
                    if name.startswith("part-")
                )
        return files

    def paths(self, parts: Iterable[str]) -> list[str]:
        """Return the full paths of ``parts``."""
        return [f"{self.path}/data/{part}" for part in parts]

    def read(
        self, version: Version | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a version (the current one by default), optionally restricted to ``parts``."""
        version = self._readable(version or self.current())
        df = self._scan(
            version, [*version.parts, *version.upserts] if parts is None else parts
        )
        if not version.upserts:
            return df
        upserts_df = self._scan(version, version.upserts)
        return drop_superseded(df, upserts_df, version.key, _WRITTEN_BY.name).drop(
            _WRITTEN_BY.name
        )

    def read_files(self, version: Version) -> DataFrame:
        """Read all rows in a version's files, including superseded ones, adding ``_file`` and ``_file_size``.

        ``_written_by`` and ``_replaced_by`` are the versions of the upserts, if any, that wrote and superseded each row.
        """
        parts = [*version.parts, *version.upserts]
        file_path = F.col("_metadata.file_path") if parts else F.lit("")
        file_size = F.col("_metadata.file_size") if parts else F.lit(0)
        df = self._scan(self._readable(version), parts)
        df = df.withColumns(
            {"_file": F.substring_index(file_path, "/", -2), "_file_size": file_size}
        )
        if not version.upserts:
            return df.withColumns(
                dict.fromkeys(
                    (_WRITTEN_BY.name, "_replaced_by"), F.lit(None).cast("int")
                )
            )
        upserts_df = self._scan(version, version.upserts)
        return with_superseding_version(
            df, upserts_df, version.key, _WRITTEN_BY.name, "_replaced_by"
        )

    def create(self, schema: StructType) -> Version:
        """Create an empty table with the given schema, replacing any existing table."""
        return self._commit(self.current(), Version(schema=schema), "create")

    def replace(
        self,
        df: DataFrame,
        *,
        cluster_by: Sequence[str] = (),
        presorted: bool = False,
        file_format: str = "parquet",
        at: datetime | None = None,
        marks: CommitMetadata | None = None,
    ) -> Version:
        """Create the table, or replace its data, schema, layout and commit metadata.

        Set ``presorted`` to skip clustering when ``df`` is already sorted by ``cluster_by``.
        """
        base = self.current()
        part = self._write(df, file_format, () if presorted else cluster_by)
        snapshot = Version(
            schema=df.schema,
            file_format=file_format,
            cluster_by=list(cluster_by),
            parts=[part],
        )
        return self._commit(base, snapshot, "replace", at, marks)

    def append(
        self,
        df: DataFrame,
        *,
        at: datetime | None = None,
        marks: CommitMetadata | None = None,
    ) -> Version:
        """Append rows without clustering, matching columns by name. Create the table if it does not exist."""
        base = self.current()
        schema = base.schema if base.number else df.schema
        df = df if df.schema == schema else conform_to_schema(df, schema)
        part = self._write(
            _with_commit_version(df, base) if base.upserts else df, base.file_format
        )
        return self._commit(
            base,
            replace(base, schema=schema, parts=[*base.parts, part]),
            "append",
            at,
            marks,
        )

    def upsert(
        self,
        base: Version,
        df: DataFrame,
        key: str,
        *,
        at: datetime | None = None,
        marks: CommitMetadata | None = None,
    ) -> Version:
        """Upsert ``df`` into ``base``, superseding all rows with a matching ``key``. Null keys never match.

        Only ``df`` is written (merge-on-read). It may add new columns, which are null for existing rows.
        """
        if base.file_format != "parquet" or (base.upserts and base.key != key):
            raise ValueError(f"{self.path} takes no upserts by {key}")
        if missing_columns := {
            (f.name, f.dataType.simpleString()) for f in base.schema
        }.difference(df.dtypes):
            raise ValueError(
                f"the rows lack columns of {self.path}: {sorted(missing_columns)}"
            )
        upserts = [
            *base.upserts,
            self._write(
                rebalance_partitions(_with_commit_version(df, base)), base.file_format
            ),
        ]
        return self._commit(
            base,
            replace(base, schema=df.schema, upserts=upserts, key=key),
            "upsert",
            at,
            marks,
        )

    def rewrite(
        self,
        base: Version,
        files: Collection[str],
        df: DataFrame,
        operation: str,
        at: datetime | None = None,
        *,
        presorted: bool = False,
    ) -> Version:
        """Replace ``files`` and all upserts in ``base`` with ``df``, clustering it unless ``presorted``."""
        affected_parts = {
            *files,
            *(name.partition("/")[0] for name in files),
        }.intersection(base.parts)
        parts = [
            *(part for part in base.parts if part not in affected_parts),
            *sorted(self.files(affected_parts).difference(files)),
            self._write(df, base.file_format, () if presorted else base.cluster_by),
        ]
        return self._commit(base, replace(base, parts=parts, upserts=[]), operation, at)

    def restore(self, version: Version, at: datetime | None = None) -> Version:
        """Restore the table to an earlier version without copying any data."""
        return self._commit(self.current(), self._readable(version), "restore", at)

    def _has(self, number: int) -> bool:
        return self._folder.exists(_log_entry_path(number))

    def _newest_number(self) -> int:
        """Find the latest version number. Numbers are contiguous, so exponential search avoids listing the whole log."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda number: not self._has(number),
            )
            - 1
        )

    def _readable(self, version: Version) -> Version:
        if version.number == 0:
            raise VersionUnavailableError(f"there is no table at {self.path}")
        if version.number < self.oldest_retained():
            raise VersionUnavailableError(
                f"version {version.number} of {self.path} has expired"
            )
        return version

    def _scan(self, version: Version, parts: Iterable[str]) -> DataFrame:
        schema = (
            StructType([*version.schema, _WRITTEN_BY])
            if version.upserts
            else version.schema
        )
        paths = self.paths(parts)
        if not paths:
            return conform_to_schema(self.spark.range(0), schema)
        if version.file_format == "csv":
            return read_csv(self.spark, paths, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self, df: DataFrame, file_format: str, cluster_by: Sequence[str] = ()
    ) -> str:
        part = uuid4().hex
        df = cluster_by_range(df, cluster_by) if cluster_by else df
        if file_format == "csv":
            write_csv(df, *self.paths([part]), compression="gzip")
        elif file_format == "parquet":
            df.write.parquet(*self.paths([part]), compression=PARQUET_CODEC)
        else:
            raise ValueError(
                f"a table is stored as parquet or csv, not as {file_format}"
            )
        return part

    def _commit(
        self,
        base: Version,
        snapshot: Version,
        operation: str,
        at: datetime | None = None,
        marks: CommitMetadata | None = None,
    ) -> Version:
        """Commit ``snapshot`` as the next version after ``base``. Commit timestamps never decrease."""
        if at and at < base.committed_at:
            raise ValueError(
                f"cannot commit at {at}: version {base.number} dates from {base.committed_at}"
            )
        version = replace(
            snapshot,
            number=base.number + 1,
            operation=operation,
            committed_at=at or max(utc_now(), base.committed_at),
            marks={**snapshot.marks, **(marks or {})},
        )
        try:
            self._folder.create_text(_log_entry_path(version.number), version.to_json())
        except FileExistsError as error:
            raise CommitConflictError(
                f"{self.path} already has a version {version.number}"
            ) from error
        logger.info(
            "committed version %d (%s) of %s", version.number, operation, self.path
        )
        return version


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the format used for commit and load timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def _log_entry_path(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _with_commit_version(df: DataFrame, base: Version) -> DataFrame:
    return df.withColumn(_WRITTEN_BY.name, F.lit(base.number + 1))
