from datetime import datetime

import pytest

from tests.helpers import to_multiset, create_df, count_writes_by_source
from wardhouse.quality import publishing
from wardhouse.quality.data_tests import accepted_values, not_null, primary_key, unique
from wardhouse.quality.publishing import PublishValidationError, publish_with_quarantine
from wardhouse.sources.tables import read_table

OLD = datetime(2024, 1, 1)
NEW = datetime(2024, 2, 1)
TESTS = [
    *primary_key("beds", "key"),
    *not_null("beds", "ward"),
    *accepted_values("beds", "state", ["free", "taken"]),
]
ROWS = [
    (1, "a", "free", OLD),
    (1, "b", "taken", NEW),
    (1, "b", None, NEW),
    (2, "b", "free", OLD),
    (2, "b", "free", OLD),
    (2, None, "lost", NEW),
]


def test_latest_valid_rows_are_published_and_preserved_when_next_publish_fails(
    spark, tmp_path
):
    models = {
        "beds": create_df(
            spark, "key int, ward string, state string, loaded_at timestamp_ntz", ROWS
        )
    }
    publish_with_quarantine(spark, models, TESTS, str(tmp_path))
    with pytest.raises(PublishValidationError):
        publish_with_quarantine(
            spark,
            {"beds": models["beds"].fillna("free")},
            [*TESTS, *unique("beds", "ward")],
            str(tmp_path),
        )

    assert to_multiset(
        read_table(spark, str(tmp_path), "published_beds")
    ) == to_multiset([ROWS[2], ROWS[3]])
    quarantined_rows = read_table(spark, str(tmp_path), "quarantined_beds").collect()
    assert to_multiset(
        (row[:4], row.outcome, *row.failed_tests) for row in quarantined_rows
    ) == to_multiset(
        [
            *[(ROWS[index], "duplicate", "unique(key)") for index in (0, 1, 4)],
            (ROWS[5], "invalid", "not_null(ward)", "accepted_values(state)"),
        ]
    )


def publish(spark, output_dir, rows):
    beds_df = create_df(
        spark, "key int, ward string, state string, loaded_at timestamp_ntz", rows
    )
    publish_with_quarantine(spark, {"beds": beds_df}, TESTS, str(output_dir))


def test_large_model_is_scanned_only_to_prefilter_split_validate_and_publish(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert count_writes_by_source(lambda: publish(spark, tmp_path, ROWS))["beds"] == 4


@pytest.mark.parametrize("broadcast_limit", ["10m", "1", "-1"])
def test_each_row_has_one_outcome_with_or_without_prefiltering(
    spark, tmp_path, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    published_rows = [
        (1, "a", "free", OLD),
        (2, "a", None, None),
        (3, "a", "free", OLD),
    ]
    duplicate_rows = [(1, "a", "free", OLD), (1, "a", "free", None)]
    invalid_rows = [
        (None, "a", "free", OLD),
        (None, "a", "free", OLD),
        (3, None, "free", NEW),
        (4, "a", "", OLD),
    ]
    publish(spark, tmp_path, [*invalid_rows, *duplicate_rows, *published_rows])

    assert to_multiset(
        read_table(spark, str(tmp_path), "published_beds")
    ) == to_multiset(published_rows)
    assert to_multiset(
        read_table(spark, str(tmp_path), "quarantined_beds").drop("failed_tests")
    ) == to_multiset(
        [
            *((*row, "duplicate") for row in duplicate_rows),
            *((*row, "invalid") for row in invalid_rows),
        ]
    )


def test_publish_fails_when_duplicates_remain_in_prefiltered_model(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(publishing, "keep_first", lambda df, keys, order: df)
    with pytest.raises(PublishValidationError):
        publish(spark, tmp_path, ROWS)
