"""Time travel: version history, restore point lookup and version expiry."""

from datetime import datetime, timedelta
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import total
from wardhouse.operators.frames import create_literal_df, union_all
from wardhouse.sources.versioned import Version, VersionedTable, VersionUnavailableError

# How long previous table versions stay recoverable, in days.
RETENTION_DAYS = 7

# Number of versions a job reports on completion: one day of hourly commits.
RECENT_VERSIONS = 24


def describe_history(
    table: VersionedTable, newest: int | None = RECENT_VERSIONS
) -> DataFrame:
    """Return the operation, commit time and retention status of the ``newest`` versions, or of all if None."""
    oldest_retained = table.oldest_retained()
    versions = [
        {
            "version_no": version.number,
            "operation": version.operation,
            "committed_at": version.committed_at.isoformat(),
            "retained": version.number >= oldest_retained,
        }
        for version in islice(table.history(), newest)
    ]
    schema = (
        "version_no int, operation string, committed_at timestamp_ntz, retained boolean"
    )
    return create_literal_df(table.spark, versions, schema)


def count_by_version(
    table: VersionedTable, numbers: range, **conditions: Column
) -> DataFrame:
    """Count the rows matching each condition per ``version_no``.

    Consecutive versions that differ only by upserts share files, so each such range is counted in one scan.
    """
    starts = [
        number
        for number in numbers
        if number == numbers[0] or table.version(number).operation != "upsert"
    ]
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]

    def count_version_range(start: int, stop: int) -> DataFrame:
        valid_from = F.greatest("_written_by", F.lit(start)).alias("since")
        valid_until = F.coalesce("_replaced_by", F.lit(stop)).alias("until")
        row_versions = table.read_files(table.version(stop - 1))
        interval_counts = (
            row_versions.groupBy(valid_from, valid_until)
            .agg(*count_exprs)
            .filter("since < until")
        )
        return interval_counts.withColumn(
            "version_no", F.explode(F.sequence("since", F.col("until") - 1))
        )

    all_versions = create_literal_df(
        table.spark, ({"version_no": number} for number in numbers), "version_no int"
    )
    partial_counts = union_all(
        [all_versions, *map(count_version_range, starts, [*starts[1:], numbers.stop])]
    )
    return partial_counts.groupBy("version_no").agg(
        *[total(name).alias(name) for name in conditions]
    )


def get_version_as_of(table: VersionedTable, timestamp: datetime) -> Version:
    """Return the latest version committed at or before ``timestamp``."""
    for version in table.history():
        if version.committed_at <= timestamp:
            return version
    raise VersionUnavailableError(f"{table.path} did not exist at {timestamp}")


def get_version_before(table: VersionedTable, operation: str) -> Version:
    """Return the version preceding the most recent ``operation``, such as ``delete``."""
    for version in table.history():
        if version.operation == operation:
            return table.version(version.number - 1)
    raise VersionUnavailableError(f"{table.path} has had no {operation}")


def get_min_retained_version(
    table: VersionedTable, now: datetime, retention_days: int = RETENTION_DAYS
) -> int:
    """Return the number of the oldest version that was current at any point in the retention period."""
    cutoff = now - timedelta(days=retention_days)
    return next(
        (
            version.number
            for version in table.history()
            if version.committed_at <= cutoff
        ),
        1,
    )


def expire_versions(
    table: VersionedTable, now: datetime, retention_days: int = RETENTION_DAYS
) -> None:
    """Expire versions not needed for time travel within the retention period. The latest is always retained."""
    table.expire_through(get_min_retained_version(table, now, retention_days) - 1)


def list_reclaimable_files(table: VersionedTable) -> list[str]:
    """List the paths referenced only by expired versions. Deleting them is left to the table's owner."""
    oldest_retained = table.oldest_retained()
    retained, expired = set(), set()
    for version in table.history():
        (retained if version.number >= oldest_retained else expired).update(
            version.parts, version.upserts
        )
    return table.paths(sorted(table.files(expired - retained) - table.files(retained)))
