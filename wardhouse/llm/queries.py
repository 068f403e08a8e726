"""Entry points that run each operator on a full table in a data directory and return row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.byte_bpe import ByteBpe, encode_texts
from wardhouse.llm.jaccard_join import jaccard_join
from wardhouse.llm.license_scan import license_report
from wardhouse.llm.lm_scoring import score_texts, train_language_model
from wardhouse.llm.packing import pack_by_retrieval
from wardhouse.llm.quality_classifier import classify_quality
from wardhouse.llm.quality_rules import BASE_POLICY, CURRENT_POLICY, evaluate_rules
from wardhouse.llm.substring_dedup import remove_duplicate_spans
from wardhouse.llm.tokenising import DocumentTokenizer
from wardhouse.llm.top_k_search import quantise, search_top_k
from wardhouse.llm.vocabularies import get_tokenizer_path
from wardhouse.llm.words import words_of
from wardhouse.sources.tables import read_table


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 13
) -> DataFrame:
    """Count each document's words in spans duplicated from earlier documents, and hash the remaining words."""
    deduped_df = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words
    )
    digest = F.sha2(F.concat_ws(" ", words_of("text")), 256)
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        digest.alias("kept_sha256"),
        F.size("removed").alias("n_repeats"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    bpe = ByteBpe.from_rank_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return encode_texts(
        read_table(spark, data_dir, "documents"), bpe, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out one seventh from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    scores = score_texts(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and a comma-separated list of all matches."""
    report = license_report(read_table(spark, data_dir, "documents"))
    return report.withColumn("licenses", F.concat_ws(",", "licenses"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences using end-of-word BPE, returning pieces with token id checksums."""
    path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = pack_by_retrieval(
        docs, DocumentTokenizer.from_file(path, end_id=2, by_word=True), window=4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, without the token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier, holding out one fifth of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(5, 0)
    scores = classify_quality(docs, labels.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return search_top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group and match count."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words, percent
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main measurements, base and current policy results, and failed-rule bitmask."""
    return evaluate_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps()).alias("base_failed"),
        CURRENT_POLICY.keeps().alias("kept"),
        "failed_rules",
    )
