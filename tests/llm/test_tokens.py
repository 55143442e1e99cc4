"""Tests for token encoding, decoding and counting against reference Viterbi and SentencePiece."""

from __future__ import annotations

import os
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from staffcast.llm import queries
from staffcast.llm.double_array import NO_VALUE, ROOT, DoubleArrayTrie
from staffcast.llm.piece_codec import decode, decode_ids, encode, encode_texts
from staffcast.llm.token_counts import count_batch_tokens, count_tokens
from staffcast.llm.vocabulary import DEFAULT_MODEL, MARKER, load_vocabulary
from staffcast.sources.tables import literal_table
from tests.llm.support import read_sample_rows, make_documents_df


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


@pytest.fixture(scope="module")
def plain_encode(vocabulary, library):
    ids = {
        library.id_to_piece(i).replace(MARKER, " "): i for i in range(259, len(library))
    }

    def viterbi(text: str) -> list[int]:
        text, best = text and " " + text, [(0.0, [])]
        for end in range(1, len(text) + 1):
            starts = [
                start
                for start in range(max(0, end - 16), end)
                if text[start:end] in ids
            ]
            candidates = [(start, [ids[text[start:end]]]) for start in starts]
            candidates.append((end - 1, [3 + byte for byte in text[end - 1].encode()]))
            scores = [
                best[start][0] + vocabulary.scores[tokens].sum()
                for start, tokens in candidates
            ]
            start, tokens = candidates[np.argmax(scores)]
            best.append((max(scores), best[start][1] + tokens))
        return best[-1][1]

    return viterbi


def serialize_unigram_model(vocabulary, library) -> bytes:
    """Serialize the pieces and scores as a unigram model in SentencePiece's protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = []
    type_checks = {2: library.is_unknown, 3: library.is_control, 6: library.is_byte}
    for i in range(len(library)):
        piece_type = next(
            (type_id for type_id, check in type_checks.items() if check(i)), 1
        )
        score_and_type = struct.pack(
            "<BfBB",
            0x15,
            vocabulary.scores[i] if piece_type == 1 else 0,
            0x18,
            piece_type,
        )
        pieces.append(
            encode_field(
                1, encode_field(1, library.id_to_piece(i).encode()) + score_and_type
            )
        )
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x18\x01\x20\x00"
    return (
        b"".join(pieces)
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, preserve_whitespace)
    )


KEYS = st.binary(max_size=4)


@given(st.dictionaries(KEYS.filter(len), st.integers(0, 99)), KEYS)
def test_double_array_trie_contains_exactly_the_inserted_keys(entries, probe_key):
    trie = DoubleArrayTrie.of(entries)
    for key in (*entries, probe_key):
        state = np.array([ROOT])
        for byte in key:
            state = trie.step(state, byte)
        assert trie.value[state[0]] == entries.get(key, NO_VALUE)


FRAGMENTS = st.sampled_from(
    [" ", "  ", "the", "ing", "\n", "<s>", MARKER, "東", "a" * 140, "="]
)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=5), max_size=8).map("".join), max_size=5
    )
)
def test_encoding_matches_viterbi_and_round_trips(vocabulary, plain_encode, texts):
    raw = pa.array([text.encode() for text in texts], pa.binary())
    ids = encode_texts(vocabulary, raw)
    expected = [plain_encode(text) for text in texts]
    assert ids.to_pylist() == expected
    assert decode_ids(vocabulary, ids).to_pylist() == raw.to_pylist()
    assert count_batch_tokens(vocabulary, raw).to_pylist() == [
        {"n_tokens": len(tokens), "log_score": vocabulary.scores[tokens].sum()}
        for tokens in expected
    ]


def test_word_segmentation_matches_sentencepiece(vocabulary, library, medium, tmp_path):
    (tmp_path / "unigram.model").write_bytes(
        serialize_unigram_model(vocabulary, library)
    )
    unigram = sentencepiece.SentencePieceProcessor(str(tmp_path / "unigram.model"))
    words = sorted(
        {
            w
            for row in read_sample_rows(medium, "documents")
            for w in row["text"].split(" ")
        }
    )
    words += ["  two  spaces ", "😀🦜 東京\t\x00", "<s>"]
    actual = encode_texts(
        load_vocabulary(str(tmp_path / "unigram.model")), pa.array(words)
    )
    # SentencePiece sums scores in single precision, so it may order the same pieces differently.
    assert list(map(sorted, actual.to_pylist())) == list(
        map(sorted, unigram.encode(words))
    )


def test_sample_documents_round_trip_with_consistent_token_counts(
    spark, medium, library
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(medium, "documents")
    }
    encoded = queries.sentencepiece_round_trip(spark, medium.path).collect()
    assert {row.doc_id: library.decode(row.token_ids) for row in encoded} == texts
    assert all(row.round_trip for row in encoded)
    counts_df = queries.token_counts(spark, medium.path).select("doc_id", "n_tokens")
    assert dict(counts_df.collect()) == {
        row.doc_id: len(row.token_ids) for row in encoded
    }


def test_handles_edge_case_rows(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "x" * 200_000,
        "Many wörds, one text. " * 300_000,
    ]
    documents_df = make_documents_df(spark, [(None, text) for text in texts])
    result_df = (
        documents_df.withColumn("ids", encode("text", vocabulary))
        .withColumn("back", decode("ids", vocabulary))
        .withColumn("counted", count_tokens("text", vocabulary))
        .selectExpr("back <=> text", "counted.n_tokens = nvl(array_size(ids), 0)")
    )
    assert list(map(tuple, result_df.collect())) == [(True, True)] * len(texts)
    empty_df = documents_df.limit(0)
    assert empty_df.select(
        encode("text", vocabulary), count_tokens("text", vocabulary)
    ).isEmpty()


def test_special_token_decoding_matches_sentencepiece(spark, vocabulary, library):
    sequences = [
        [1, *library.encode("a b"), 2],
        [272, 0, 272],
        [272, 3 + 0xE6, 272],
        [],
    ]
    ids_df = literal_table(spark, zip(sequences), "ids array<int>")
    assert [row[0] for row in ids_df.select(decode("ids", vocabulary)).collect()] == [
        library.decode(ids) for ids in sequences
    ]
