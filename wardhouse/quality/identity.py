"""Identity resolution for people registered under multiple patient ids."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.components import connected_components, build_group_edges
from wardhouse.operators.joins import lookup_join


def build_identity_clusters(patients: DataFrame) -> DataFrame:
    """Return each patient id with its ``master_id`` (the smallest id in its cluster) and the cluster size.

    Two ids are linked if any of their rows match on two of birth date, email and phone digits, and
    clusters are the connected components of these links. There is no pairwise comparison: each row gets up to
    three match keys, one per pair of fields, so cost stays linear even if many rows share a placeholder value.
    """
    match_fields = {
        "dob": F.col("dob").cast("string"),
        "email": F.trim("email"),
        "phone": F.regexp_replace("phone", "[^0-9]+", ""),
    }
    match_keys = [
        F.when(
            (F.col(first) != "") & (F.col(second) != ""),
            F.struct(
                F.lit(pair_index).alias("kind"),
                F.col(first).alias("first"),
                F.col(second).alias("second"),
            ),
        )
        for pair_index, (first, second) in enumerate(combinations(match_fields, 2))
    ]
    match_keys_df = patients.withColumns(match_fields).select(
        "patient_id", F.explode(F.array(*match_keys)).alias("group")
    )
    components_df = connected_components(
        build_group_edges(
            match_keys_df.filter(F.isnotnull("group")), "patient_id", "group"
        )
    )

    cluster_sizes_df = components_df.groupBy("parent").agg(
        (F.count("*") + 1).alias("size")
    )
    linked_df = lookup_join(components_df, cluster_sizes_df, ["parent"]).unionByName(
        cluster_sizes_df.withColumn("node", F.col("parent"))
    )
    patient_ids_df = patients.select("patient_id").distinct()
    return patient_ids_df.join(
        linked_df.withColumnRenamed("node", "patient_id"), "patient_id", "left"
    ).select(
        "patient_id",
        F.coalesce("parent", "patient_id").alias("master_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
