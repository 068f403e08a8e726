"""Check that query entry points match their reference SQL on the sample tables and return no rows for empty tables.

The medium dataset is the smallest in which a task processes its texts in multiple slices.
"""

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from wardhouse.llm import queries
from wardhouse.sql_specs import render_sql_spec

QUERIES_WITH_SQL = [
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.nearest_vectors,
    queries.rule_verdicts,
]
OTHER_QUERIES = [
    queries.byte_bpe_round_trip,
    queries.language_model_scores,
    queries.document_licenses,
    queries.packing_plan,
    queries.quality_scores,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(
        query(spark, medium_dir), render_sql_spec(query.__name__), medium_dir
    )


def test_unigram_baseline_matches_reference_sql(spark, medium_dir, tmp_path):
    doc_ids = pq.read_table(shutil.copy(f"{medium_dir}/documents.parquet", tmp_path))[
        "doc_id"
    ].to_pylist()
    held_out_ids = [
        doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    pq.write_table(
        pa.table({"doc_id": held_out_ids}), tmp_path / "held_out_ids.parquet"
    )

    scores_df = queries.language_model_scores(spark, str(tmp_path)).drop(
        "score", "n_bytes", "bits_per_byte"
    )
    assert_matches_sql(scores_df, render_sql_spec("unigram_scores"), str(tmp_path))


@pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL + OTHER_QUERIES, ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, query):
    for table in ("documents", "embeddings", "labels"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
