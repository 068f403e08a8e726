from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import to_multiset, create_df, collect_tuples
from wardhouse.operators.frames import conform_to_schema, trim_strings
from wardhouse.operators.joins import join_ignoring_case, filter_by_keys
from wardhouse.operators.layout import cluster_by_range


def test_trim_strings_removes_spaces_only(spark):
    df = create_df(
        spark, "text string, number int", [("  a ", 1), ("\ta", 2), ("  ", 3)]
    )
    assert collect_tuples(trim_strings(df)) == [("a", 1), ("\ta", 2), ("", 3)]
    assert collect_tuples(trim_strings(df, empty_as_null=True))[2] == (None, 3)


def test_conform_to_schema_matches_columns_by_name(spark):
    df = create_df(spark, "extra int, b int, a string", [(0, 1, "x")])
    assert collect_tuples(
        conform_to_schema(df, StructType.fromDDL("a string, b string, c date"))
    ) == [("x", "1", None)]


def test_filter_by_keys_does_not_duplicate_rows_or_match_nulls(spark):
    df = create_df(spark, "n int, id string", [(1, "a"), (1, "a"), (2, "b"), (3, None)])
    assert to_multiset(
        filter_by_keys(df, create_df(spark, "id string", [("a",), ("a",), (None,)]))
    ) == to_multiset([(1, "a"), (1, "a")])


def test_case_insensitive_join_does_not_trim_join_keys(spark):
    left_df = create_df(spark, "named string", [("eye CLINIC",), (" Eye Clinic",)])
    right_rows = [("Eye Clinic",)]
    joined_df = join_ignoring_case(
        left_df, create_df(spark, "name string", right_rows), "named", "name"
    )
    assert to_multiset(joined_df) == to_multiset(
        [("eye CLINIC", "Eye Clinic"), (" Eye Clinic", None)]
    )


def test_cluster_by_range_spreads_skewed_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    skewed_df = spark.range(16_000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, 7) AS key"
    )
    partition_sizes = [
        size
        for _, size in collect_tuples(
            cluster_by_range(skewed_df, ["key"]).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 16_000
    assert max(partition_sizes) < 4_000
