import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import get_final_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from wardhouse.llm.packing import (
    CorpusStatistics,
    ShardIndex,
    assemble_sequences,
    pack_by_retrieval,
    order_by_retrieval,
)
from wardhouse.llm.queries import packing_plan
from wardhouse.llm.tokenising import DocumentTokenizer
from wardhouse.llm.vocabularies import get_tokenizer_path

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def unpack_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"), [(WORD_ENDS, True, 2), (BYTE_LEVEL, False, 70_000)]
)
def test_packs_every_token_exactly_once_without_gaps(spark, name, by_word, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        "It's DONE, 12.5%!",
        *(generate_text(seed % 20, seed) for seed in range(1, 60)),
    ]
    tokenizer = DocumentTokenizer.from_file(
        get_tokenizer_path(name), end_id, by_word=by_word
    )
    packed_df = pack_by_retrieval(
        create_documents_df(spark, enumerate(texts), "ids", "offset"),
        tokenizer,
        64,
        shard_tokens=2000,
    )
    pieces = packed_df.coalesce(1).collect()

    ids_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, 4 * piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(piece.ids),
        )
        ids_by_doc[piece.doc_id] += unpack_ids(piece.ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(ids_by_doc[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length

    encode = Tokenizer.from_file(str(get_tokenizer_path(name))).encode
    assert ids_by_doc == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, end_id]
        for doc_id, text in enumerate(texts)
    }
    assert max(sequence_lengths.values()) == 64
    assert sequence_lengths.total() > 0.99 * 64 * len(sequence_lengths)
    assert "Exchange" not in get_final_plan(packed_df)


def test_packing_plan_has_correct_token_checksums_and_low_padding(spark, medium_dir):
    doc_ids, texts = zip(
        *collect_tuples(
            spark.read.parquet(f"{medium_dir}/documents.parquet").select(
                "doc_id", "text"
            )
        )
    )
    encodings = Tokenizer.from_file(
        str(get_tokenizer_path(WORD_ENDS))
    ).encode_batch_fast(texts, add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(doc_ids, encodings)
    }

    pieces = packing_plan(spark, medium_dir).collect()
    assert all(
        piece.ids_crc32
        == zlib.crc32(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) > 0.99 * 4096 * len(
        {piece.sequence_id for piece in pieces}
    )


@pytest.fixture(scope="module")
def both_ways():
    return [
        DocumentTokenizer.from_file(get_tokenizer_path(WORD_ENDS), 2, by_word=by_word)
        for by_word in (True, False)
    ]


TEXT_FRAGMENTS = st.characters(max_codepoint=0x52F) | st.sampled_from(
    [*"aS'.<=1 \u0301\u0338İΣ", "re", "<|endoftext|>"]
)


@settings(database=None, deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(both_ways, texts):
    per_word_ids, full_text_ids = (
        tokenizer.encode(pa.array(texts)) for tokenizer in both_ways
    )
    assert per_word_ids.equals(full_text_ids)


def test_window_is_filled_with_nearest_neighbours_of_seed_document(spark):
    # Synthetic texts of four tokens each, cycling through three topics.
    texts = [
        "cat dog fox",
        "red blue green",
        "one two six",
        "dog fox pig",
        "blue pink red",
        "six ten two",
        None,
    ]
    rows = [(None if text is None else i % 3, text) for i, text in enumerate(texts)]
    tokenizer = DocumentTokenizer.from_file(
        get_tokenizer_path(WORD_ENDS), 2, by_word=True
    )
    pieces_df = pack_by_retrieval(
        create_documents_df(spark, rows).coalesce(1), tokenizer, window=8
    )
    sequences = (
        assemble_sequences(pieces_df, window=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )

    assert [row.doc_ids for row in sequences] == [[0, 0], [1, 1], [2, 2], [None]]
    assert (unpack_ids(sequences[-1].ids), sequences[-1].lengths) == (
        [2] + [9] * 7,
        [1],
    )


def test_index_scores_by_bm25_and_split_document_seeds_next_window():
    shard = [
        np.array(ids, "<u2")
        for ids in ([1, 2], [7, 7], [3, 3, 4], [2, 3, 3], [1, 8, 8, 8, 8])
    ]
    index = ShardIndex(shard, CorpusStatistics(np.arange(9.0), mean_length=3))

    def compute_bm25_weight(term, ids):
        term_freq = list(ids).count(term)
        return term * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * len(ids) / 3))

    assert index.scores(3, 10) == pytest.approx(
        [math.fsum(compute_bm25_weight(term, ids) for term in (2, 3)) for ids in shard]
    )
    assert order_by_retrieval(index, window=4, query_terms=10) == [0, 3, 2, 1, 4]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="keeps white space"):
        DocumentTokenizer.from_file(get_tokenizer_path(BYTE_LEVEL), 0, by_word=True)
