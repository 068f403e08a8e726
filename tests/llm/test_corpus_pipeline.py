"""All documents are synthetic, and some are deliberately corrupted."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import to_multiset, create_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

PASSAGE = generate_text(100, 60)
QUOTATION = generate_text(101, 30)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 80 + doc_id)) for doc_id in range(20)] + [
    (20, f"{generate_text(20, 100)}\n{PASSAGE}\n{QUOTATION}"),
    (21, f"{generate_text(21, 100)} {QUOTATION}"),
    (None, generate_text(22, 20_000)),
]
RULE_FAILING_DOCS = [(30, text) for text in EDGE_CASE_TEXTS]
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 90).replace(" ", "; ")) for doc_id in range(40, 46)
]
DUPLICATE_DOCS = [
    (50, CLEAN_DOCS[1][1]),
    (51, f"{CLEAN_DOCS[2][1]} again"),
    CLEAN_DOCS[3],
]
REPEATED_PASSAGE_DOCS = [
    (60, f"{PASSAGE}\n{generate_text(60, 100)}"),
    (61, f"{CLEAN_DOCS[4][1]} {CLEAN_DOCS[5][1]}"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    docs_df = create_documents_df(
        spark,
        CLEAN_DOCS
        + RULE_FAILING_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + REPEATED_PASSAGE_DOCS,
        "n_words",
        "document",
    )
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in [*range(15), 40, 41, 42, 43]]
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, data_dir, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces_df = corpus_pipeline.run(spark, data_dir)

    expected_docs = [*CLEAN_DOCS, (60, generate_text(60, 100))]
    assert [
        to_multiset(docs_df.select("doc_id", "text")) for docs_df in stage_inputs[1:]
    ] == [
        to_multiset(
            CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + REPEATED_PASSAGE_DOCS
        ),
        to_multiset(CLEAN_DOCS + DUPLICATE_DOCS + REPEATED_PASSAGE_DOCS),
        to_multiset(CLEAN_DOCS + REPEATED_PASSAGE_DOCS),
        to_multiset(expected_docs),
    ]
    assert all(docs_df.dtypes == stage_inputs[0].dtypes for docs_df in stage_inputs)
    assert (
        stage_inputs[-1]
        .filter("n_chars != length(text) OR n_words != 'extra'")
        .isEmpty()
    )
    totals_df = pieces_df.groupBy("doc_id", "doc_tokens").sum("length")
    assert {
        doc_id
        for doc_id, doc_tokens, packed_tokens in collect_tuples(totals_df)
        if doc_tokens == packed_tokens
    } == {doc_id for doc_id, _ in expected_docs}


def test_output_is_empty_when_first_stage_drops_all_documents(spark, tmp_path):
    create_documents_df(spark, RULE_FAILING_DOCS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
