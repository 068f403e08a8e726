import pyarrow.parquet as pq
import pytest

from tests.helpers import to_multiset, create_df, collect_tuples
from wardhouse.maintenance import clustering
from wardhouse.plans.warehouse import Warehouse


def write_clustered_table(spark, table, day_ranges):
    """Write a table clustered by ``day``, with one file per day range."""
    first_df, *remaining_dfs = [
        create_df(spark, "day int", zip(bounds)).coalesce(1) for bounds in day_ranges
    ]
    table.replace(first_df, cluster_by=["day"])
    for df in remaining_dfs:
        table.append(df)


def test_fact_file_statistics_allow_data_skipping_by_date(
    spark, sample_dir, tmp_path, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    fact_table = clustering.store_fact(
        Warehouse(spark, sample_dir)["fact_billing"], str(tmp_path), "fact_billing"
    )

    column_index = fact_table.current().schema.names.index("billing_date")
    footers = [
        pq.read_metadata(path)
        for path in fact_table.paths(fact_table.files(fact_table.current().parts))
    ]
    date_stats = [
        footer.row_group(0).column(column_index).statistics for footer in footers
    ]
    assert len(date_stats) == 8
    assert (
        sum(str(stats.min) <= "2023-03-15" <= str(stats.max) for stats in date_stats)
        == 1
    )


def test_file_depths_match_brute_force_overlap_counts(spark, table):
    day_ranges = [
        (0, 10),
        (10, 20),
        (20, 30),
        (12, 18),
        (15, 25),
        (16, 16),
        (30, 30),
        (30, 30),
    ]
    write_clustered_table(spark, table, day_ranges)

    def get_depth(day):
        return sum(low <= day < high for low, high in day_ranges)

    expected = [
        (max(get_depth(low), 1), any(get_depth(day) > 2 for day in range(low, high)))
        for low, high in day_ranges
    ]
    assert to_multiset(
        clustering.compute_file_depths(table, table.current()).select(
            "depth", "is_scattered"
        )
    ) == to_multiset(expected)


def test_recluster_rewrites_only_overlapping_files_and_preserves_rows(spark, table):
    write_clustered_table(
        spark, table, [(None, 5), (10, 20), (11, 21), (12, 22), (30, 40)]
    )
    rows_before = to_multiset(table.read())
    files_before = table.files(table.current().parts)

    metrics_df = clustering.recluster(table).select(
        "stage", "row_count", "max_depth", "scattered_files"
    )

    assert collect_tuples(metrics_df) == [("before", 10, 3, 3), ("after", 10, 1, 0)]
    assert to_multiset(table.read()) == rows_before
    assert len(files_before & table.files(table.current().parts)) == 2

    reclustered_version = table.current()
    clustering.recluster(table)
    assert table.current() == reclustered_version


def test_pending_upserts_increase_depth_and_are_compacted_by_recluster(spark, table):
    table.replace(
        create_df(spark, "id int, day int", [(day, day) for day in range(20)]),
        cluster_by=["day"],
    )
    for first_day in range(4):
        table.upsert(
            table.current(),
            create_df(spark, "id int, day int", [(first_day, first_day), (19, 19)]),
            "id",
        )
    rows_before = to_multiset(table.read())

    metrics_df = clustering.recluster(table).select(
        "stage", "file_count", "row_count", "max_depth"
    )
    assert collect_tuples(metrics_df) == [("before", 5, 20, 5), ("after", 1, 20, 1)]
    assert (to_multiset(table.read()), table.current().upserts) == (rows_before, [])


def test_recluster_rejects_table_without_cluster_key(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="no clustered table"):
        clustering.recluster(table)
