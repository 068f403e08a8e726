import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import to_multiset, create_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from wardhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_ids,
    encode_texts,
    serialise_model,
)
from wardhouse.llm.queries import byte_bpe_round_trip
from wardhouse.llm.vocabularies import get_tokenizer_path

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_encoders(name):
    lines = (
        line.split() for line in get_tokenizer_path(name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_encoder = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe.from_rank_file(get_tokenizer_path(name)), reference_encoder


@pytest.fixture(scope="module")
def encoders():
    return load_encoders("byte_bpe_50k.tiktoken")


def test_edge_case_encodings_match_tiktoken_and_round_trip(spark, encoders):
    bpe, reference_encoder = encoders
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        "it's  they'RE\n\n 12,5%  ",
        "a" * 1001,
    ]
    docs = create_documents_df(
        spark, [(None, text) for text in texts * 2], "ids", "decoded"
    )
    rows = collect_tuples(decode_ids(encode_texts(docs, bpe), bpe))

    assert len(rows) == 2 * len(texts)
    assert collect_tuples(encode_texts(docs, bpe, round_trip=True)) == rows
    for _, text, ids, decoded in rows:
        assert (ids, decoded) == (
            reference_encoder.encode_ordinary(text or ""),
            (text or "").encode(),
        )


def test_round_trip_report_digests_match_tiktoken_ids_and_source_text(
    spark, encoders, medium_dir
):
    def build_expected_row(doc_id, text):
        ids = encoders[1].encode_ordinary(text)
        digests = [
            hashlib.sha256(payload.encode()).hexdigest()
            for payload in (" ".join(map(str, ids)), text)
        ]
        return doc_id, len(ids), *digests

    docs = collect_tuples(
        spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    )
    assert to_multiset(byte_bpe_round_trip(spark, medium_dir)) == to_multiset(
        build_expected_row(*row) for row in docs
    )


@settings(database=None, deadline=None)
@given(texts=st.lists(st.text() | st.text("as' 1\n\t.é"), min_size=1))
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, texts):
    bpe, reference_encoder = encoders
    assert bpe.encode(pa.array(texts)).to_pylist() == [
        reference_encoder.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_code_points(encoders):
    bpe, reference_encoder = encoders
    code_point_ranges = [range(0xD800), range(0xE000, 0x20000), range(0x2A000, 0x34000)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points)
        for code_points in code_point_ranges
    ]
    assert bpe.encode(pa.array(texts)).equals(
        pa.array(map(reference_encoder.encode_ordinary, texts), pa.list_(pa.int32()))
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_merges_match_tiktoken_for_every_vocabulary_token(name):
    bpe, reference_encoder = load_encoders(name)
    texts = [
        token.decode(errors="ignore") for token in reference_encoder.token_byte_values()
    ]
    assert bpe.encode(pa.array(texts)).equals(
        pa.array(map(reference_encoder.encode_ordinary, texts), pa.list_(pa.int32()))
    )


def test_supports_noncontiguous_ranks_and_decodes_unknown_ids_to_null(spark):
    bpe = ByteBpe(serialise_model(SINGLE_BYTE_RANKS | {b"bc": 300, b"ab": 301}))
    assert bpe.encode(pa.array(["abc ab"])).to_pylist() == [[97, 300, 32, 301]]

    ids_df = create_df(
        spark,
        "ids array<int>",
        zip([[301, 0xC3], None, [], [299], [302], [-1], [97, None]]),
    )
    assert [decoded for _, decoded in collect_tuples(decode_ids(ids_df, bpe))] == [
        b"ab\xc3",
        b"",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        serialise_model({b"a": 0})
