"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's full output. Outputs are materialized, so losing an executor
only recomputes part of one stage. Filters run first because they do not shuffle text. Near-duplicate
removal precedes substring deduplication, which would reduce duplicates to fragments that no longer match.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.execution import write_step
from wardhouse.llm.jaccard_join import drop_near_duplicates
from wardhouse.llm.quality_classifier import (
    filter_by_classifier,
    fit_ranker,
    with_features,
)
from wardhouse.llm.quality_rules import filter_by_rules
from wardhouse.llm.queries import pack_documents
from wardhouse.llm.substring_dedup import remove_duplicate_spans
from wardhouse.session import get_session
from wardhouse.sources.scratch import ScratchFolder
from wardhouse.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the current quality rules. Null and empty texts are dropped as too short."""
    return filter_by_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier. All rows are kept unless ``labels`` contains both classes.

    The model is trained on the raw documents in ``sf_dir``, because the rules remove most negative examples.
    """
    raw_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_classifier(docs, fit_ranker(with_features(raw_docs), labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row per near-duplicate cluster (5-word shingles, Jaccard >= 0.8). Texts with no words are kept."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that appear in an earlier document, and update ``n_chars``.

    Documents that lose every word are dropped. Rows without duplicate spans, including null texts, are unchanged.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("document")
    deduped_df = remove_duplicate_spans(
        docs.select("doc_id", "text", metadata), min_words=50
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(document.alias("document"))
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents by lexical similarity and return the chunks with their IDs. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. The result is valid until the application ends."""
    scratch = ScratchFolder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_step(scratch, stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.output_dir)
