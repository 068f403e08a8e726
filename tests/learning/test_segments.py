import numpy as np
import pytest
from tests.helpers import create_df, collect_tuples
from wardhouse.learning import queries
from wardhouse.learning.segments import segment_patients

USAGE_SCHEMA = "patient_id string, visits long, no_shows long, lab_count long, abnormal_count long, billed long"


@pytest.mark.parametrize(("visits", "segments"), [([], 0), ([3, 3], 1), ([1, 1, 9], 2)])
def test_patients_with_identical_features_share_segment_with_few_distinct_points(
    spark, visits, segments
):
    usage_df = create_df(
        spark,
        USAGE_SCHEMA,
        [(f"P{i}", visit_count, 0, 0, 0, -i) for i, visit_count in enumerate(visits)],
    )
    assignments = collect_tuples(segment_patients(usage_df).select("visits", "segment"))
    assert (
        len(assignments),
        len(set(assignments)),
        len({segment for _, segment in assignments}),
    ) == (len(visits), segments, segments)
