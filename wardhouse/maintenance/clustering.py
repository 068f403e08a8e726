"""Write clustered fact tables, measure their clustering depth, and recluster them as it degrades.

The clustering depth at a key is the number of files whose cluster key range covers it, that is, the
number of files a query for that key cannot skip. A freshly clustered table has a depth of at most 1.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import total
from wardhouse.functions.keys import surrogate_key
from wardhouse.maintenance.changes import collect_file_names, is_affected_by_upserts
from wardhouse.operators.frames import union_all
from wardhouse.operators.layout import cluster_and_recompute
from wardhouse.plans.marts import CLUSTER_KEYS, FACT_DATES, SURROGATE_KEY_SOURCES
from wardhouse.session import run_concurrently
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import get_versioned_table
from wardhouse.sources.versioned import Version, VersionedTable

# Maximum clustering depth allowed before a key range is rewritten.
MAX_DEPTH = 2


def store_fact(
    rows: DataFrame, output_dir: str, name: str, *, presorted: bool = False
) -> VersionedTable:
    """Create or replace a fact table, sorted into files with disjoint cluster key ranges."""
    table = get_versioned_table(rows.sparkSession, output_dir, name)
    table.replace(rows, cluster_by=CLUSTER_KEYS[name], presorted=presorted)
    return table


def write_facts(
    spark: SparkSession,
    facts: Mapping[str, DataFrame],
    output_dir: str,
    *,
    presorted: bool = False,
) -> dict[str, VersionedTable]:
    """Write fact tables concurrently and return them keyed by name."""
    jobs = [
        partial(store_fact, df, output_dir, name, presorted=presorted)
        for name, df in facts.items()
    ]
    return dict(zip(facts, run_concurrently(spark, jobs), strict=True))


def count_fact_rows_by_month(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Count each fact table's rows by month, and also by department where that is a cluster key."""
    months = union_all(
        df.select(
            F.lit(name).alias("fact_name"),
            (
                F.col("department")
                if "department" in CLUSTER_KEYS[name]
                else F.lit(None)
            ).alias("department"),
            F.year(FACT_DATES[name]).alias("fact_year"),
            F.month(FACT_DATES[name]).alias("fact_month"),
        )
        for name, df in facts.items()
    )
    return months.groupBy(months.columns).agg(F.count("*").alias("row_count"))


def compute_file_depths(
    table: VersionedTable, version: Version, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return each file's count of live ``rows``, the ``depth`` at its minimum key, and an ``is_scattered`` flag.

    Upsert files are included. A file is scattered if its range covers keys deeper than ``max_depth``.
    A sweep line avoids comparing files pairwise: range starts and ends are summed per key, then
    accumulated over those keys, whose number is bounded by the calendar. Ranges exclude their maximum
    key, so adjacent files may share a boundary key and a hot key may fill many files.
    """
    key = F.struct(*version.cluster_by)
    stored_rows = table.read_files(version).withColumn(
        "is_merged", is_affected_by_upserts(version)
    )
    aggs = [F.sum("rows").alias("rows"), F.bool_or("is_merged").alias("is_merged")]
    grouped = stored_rows.withColumn(
        "rows", F.isnull("_replaced_by").cast("int")
    ).groupBy("_file", *version.cluster_by)
    file_stats = (
        grouped.agg(*aggs)
        .groupBy("_file")
        .agg(F.array(F.min(key), F.max(key)).alias("ends"), *aggs)
    )
    endpoints = materialize(file_stats, "files").select(
        "_file", "rows", "is_merged", F.posexplode("ends").alias("side", "key")
    )

    is_start = F.col("side") == 0
    depth_deltas = endpoints.groupBy("key").agg(
        F.sum(F.when(is_start, 1).otherwise(-1)).alias("step")
    )
    depths = depth_deltas.withColumn("depth", F.sum("step").over(Window.orderBy("key")))
    key_over_max_depth = F.when(F.col("depth") > max_depth, F.col("key"))
    key_stats = depths.withColumn(
        "next_too_deep", F.min(key_over_max_depth).over(Window.orderBy(F.desc("key")))
    )
    return (
        endpoints.join(key_stats, "key")
        .groupBy("_file", "rows", "is_merged")
        .agg(
            F.greatest(F.max(F.when(is_start, F.col("depth"))), F.lit(1)).alias(
                "depth"
            ),
            (F.min("next_too_deep") < F.max("key"))
            .eqNullSafe(True)
            .alias("is_scattered"),
        )
    )


def recluster(table: VersionedTable, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Rewrite scattered files together with any upserts, and return ``before`` and ``after`` clustering metrics."""
    base = table.current()
    if not base.cluster_by:
        raise ValueError(f"there is no clustered table at {table.path}")
    before = after = compute_file_depths(table, base, max_depth)
    # A new file may span the gap between two rewritten ranges and increase the depth there, so repeat as needed.
    while not after.filter("is_scattered").isEmpty():
        files = collect_file_names(after.filter("is_scattered OR is_merged"))
        clustered = _cluster_stored_rows(table.read(base, files), base.cluster_by)
        base = table.rewrite(base, files, clustered, "recluster", presorted=True)
        after = compute_file_depths(table, base, max(max_depth, 1))
    return union_all(
        [_summarise_clustering(before, "before"), _summarise_clustering(after, "after")]
    )


def _cluster_stored_rows(rows: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    """Cluster stored rows, recomputing surrogate keys from their source ids instead of shuffling them."""
    string_cols = {name for name, dtype in rows.dtypes if dtype == "string"}.difference(
        cluster_by
    )
    key_exprs = {
        key: surrogate_key(source)
        for key, source in SURROGATE_KEY_SOURCES.items()
        if {key, source} <= string_cols
    }
    return cluster_and_recompute(rows, cluster_by, key_exprs)


def _summarise_clustering(file_depths: DataFrame, stage: str) -> DataFrame:
    return file_depths.agg(
        F.lit(stage).alias("stage"),
        F.count("*").alias("file_count"),
        total("rows").alias("row_count"),
        F.avg("depth").alias("average_depth"),
        F.max("depth").alias("max_depth"),
        F.count_if("is_scattered").alias("scattered_files"),
        total(F.when(F.col("is_scattered"), F.col("rows"))).alias("scattered_rows"),
    )
