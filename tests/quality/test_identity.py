"""Tests for patient identity resolution. All personal data is synthetic."""

import itertools
import re

from tests.helpers import to_multiset, create_raw_df, collect_tuples
from wardhouse.plans.staging import stg_patients
from wardhouse.plans.warehouse import Warehouse
from wardhouse.quality import queries
from wardhouse.quality.identity import build_identity_clusters


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    normalized_records = [
        (patient_id, (dob, (email or "").strip(" "), re.sub("[^0-9]", "", phone or "")))
        for patient_id, dob, email, phone in rows
    ]
    clusters = {patient_id: {patient_id} for patient_id, _ in normalized_records}
    for (left_id, left_attrs), (right_id, right_attrs) in itertools.combinations(
        normalized_records, 2
    ):
        if (
            sum(
                bool(left) and left == right
                for left, right in zip(left_attrs, right_attrs, strict=True)
            )
            >= 2
        ):
            merged_cluster = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
    return [
        (patient_id, min(cluster), len(cluster))
        for patient_id, cluster in clusters.items()
    ]


def test_ids_are_linked_transitively_only_when_two_nonblank_attributes_match(spark):
    patients = [
        ("P3", "1980-01-01", " Ada@Post.example", "111"),
        ("P2", "1980-01-01", "ada@post.example", "(222) 2"),
        ("P4", "1999-09-09", "ada@post.example", "222-2"),
        ("P1", "1980-01-01", "", "n/a"),
        ("P0", "1980-01-01", " ", "none"),
    ]
    records = [
        dict(zip(("patient_id", "dob", "email", "phone"), patient, strict=True))
        for patient in patients
    ]
    assert to_multiset(
        build_identity_clusters(
            stg_patients(create_raw_df(spark, "patients", *records))
        )
    ) == to_multiset(
        [
            ("P2", "P2", 3),
            ("P3", "P2", 3),
            ("P4", "P2", 3),
            ("P1", "P1", 1),
            ("P0", "P0", 1),
        ]
    )


def test_clusters_match_brute_force_pairwise_comparison(spark, any_dir):
    rows = collect_tuples(
        Warehouse(spark, any_dir)["stg_patients"].select(
            "patient_id", "dob", "email", "phone"
        )
    )
    assert to_multiset(
        queries.patient_identity_clusters(spark, any_dir)
    ) == to_multiset(brute_force_clusters(rows))
