"""Test sampled segmentations against exhaustive lattice enumeration and the SentencePiece decoder."""

import math
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscore.llm.corpus import get_tokenizer_path
from ledgerscore.llm.pieces import (
    PieceSampler,
    decode_pieces,
    encode_pieces,
    load_pieces,
)
from ledgerscore.llm.queries import PIECE_MODEL
from ledgerscore.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    collect_rows,
    preserves_input_columns,
    generate_text,
    make_documents_with_conflicts,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_pieces(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def sampler(vocabulary):
    return PieceSampler(vocabulary, 0.1)


def sample_piece_ids(sampler, texts, seeds):
    return sampler(pa.array(texts, pa.string()), pa.array(seeds, pa.int64()))[
        "piece_ids"
    ].to_pylist()


def enumerate_segmentations(processor, text):
    if not text:
        return [()]
    prefix_ids = {
        length: processor.piece_to_id(text[:length])
        for length in range(1, len(text) + 1)
    }
    return [
        (piece_id, *rest)
        for length, piece_id in prefix_ids.items()
        if piece_id
        for rest in enumerate_segmentations(processor, text[length:])
    ]


def make_unigram_model(log_probabilities):
    """Return the serialised protobuf of a synthetic unigram model with byte fallback."""

    def serialise_piece(text, score, piece_type):
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    normal = 1
    unknown = 2
    byte = 6
    byte_fallback_spec = b"\x12\x03\x98\x02\x01"
    pieces = [
        serialise_piece("<unk>", 0, unknown),
        *(serialise_piece(f"<0x{value:02X}>", 0, byte) for value in range(256)),
    ]
    pieces += [
        serialise_piece(text, score, normal)
        for text, score in log_probabilities.items()
    ]
    return b"".join(pieces) + byte_fallback_spec


def test_unigram_sampling_matches_sentencepiece_distribution(tmp_path):
    path = tmp_path / "unigram.model"
    text = "abab éba"
    n_samples = 20_000
    path.write_bytes(
        make_unigram_model(
            {
                "▁": -1.5,
                "a": -2.1,
                "b": -2.7,
                "▁a": -2.2,
                "ab": -1.9,
                "ba": -3.3,
                "bab": -4.4,
            }
        )
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    sentencepiece.set_random_generator_seed(0)
    reference_samples = processor.encode(
        [text] * n_samples,
        enable_sampling=True,
        nbest_size=-1,
        alpha=0.5,
        num_threads=1,
    )
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, n_samples)
    samples = sample_piece_ids(
        PieceSampler(load_pieces(str(path)), 0.5), [text] * n_samples, seeds
    )
    actual = Counter(map(tuple, samples))
    expected = Counter(map(tuple, reference_samples))
    assert len(actual) > 15 and set(actual) == set(expected)
    assert all(
        abs(actual[ids] - expected[ids]) < 5.5 * math.sqrt(actual[ids] + expected[ids])
        for ids in actual
    )


def test_samples_segmentations_in_proportion_to_weight(vocabulary, library, sampler):
    paths = enumerate_segmentations(library, "▁then▁on")
    weights = {
        path: math.exp(0.1 * vocabulary.log_probabilities[list(path)].sum())
        for path in paths
    }
    n_samples = 60_000
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, n_samples)
    observed = Counter(
        map(tuple, sample_piece_ids(sampler, ["then on"] * n_samples, seeds))
    )
    assert len(paths) > 50 and set(observed) <= set(paths)
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[path] - expected) < 4.5 * math.sqrt(expected) + 1


def test_large_alpha_selects_most_probable_segmentation(vocabulary, library):
    best = max(
        enumerate_segmentations(library, "▁unsampled"),
        key=lambda ids: vocabulary.log_probabilities[list(ids)].sum(),
    )
    assert (
        sample_piece_ids(PieceSampler(vocabulary, 500), ["unsampled"] * 3, [1, 2, 3])
        == [list(best)] * 3
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text(" ▁a\né"), min_size=1, max_size=4))
def test_any_text_round_trips_through_vocabulary_and_sentencepiece_decoders(
    vocabulary, library, sampler, texts
):
    batch_ids = sample_piece_ids(sampler, texts, range(len(texts)))
    assert [
        data.decode()
        for data in vocabulary.decode(
            pa.array(batch_ids, pa.list_(pa.int32()))
        ).to_pylist()
    ] == texts
    assert [library.decode(piece_ids) for piece_ids in batch_ids] == texts


def test_sampling_depends_on_seed_but_not_other_rows_in_batch(sampler):
    text = generate_text(1, 60)
    (unbatched,) = sample_piece_ids(sampler, [text], [7])
    _, same_seed_ids, other_seed_ids = sample_piece_ids(
        sampler, ["something else", text, text], [5, 7, 8]
    )
    assert unbatched == same_seed_ids != other_seed_ids


def test_long_chunk_loop_matches_vectorised_sampling(sampler, monkeypatch):
    texts = [generate_text(1, 300), "a" * 300, *EDGE_CASE_TEXTS]
    expected = sample_piece_ids(sampler, texts, range(len(texts)))
    monkeypatch.setattr("ledgerscore.llm.pieces._LONG_CHUNK", 3)
    assert sample_piece_ids(sampler, texts, range(len(texts))) == expected


def test_edge_case_rows_round_trip_through_spark(spark, vocabulary):
    long_text = generate_text(2, 300_000) + "=" * 100_000
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "no id"),
        (77, generate_text(3, 40)),
        (77, generate_text(3, 40)),
    ]
    encoded = encode_pieces(
        make_documents_with_conflicts(spark, rows, "piece_ids"), vocabulary
    )
    decoded = collect_rows(decode_pieces(encoded.drop("text"), vocabulary))
    assert to_multiset(decoded, "doc_id", "text") == Counter(
        rows
    ) and preserves_input_columns(decoded)
    assert all(
        row["lossless"] and row["n_pieces"] == len(row["piece_ids"] or [])
        for row in decoded
    )
    assert {row["text"]: row["piece_ids"] for row in decoded if not row["text"]} == {
        None: None,
        "": [],
    }
    assert len({tuple(row["piece_ids"]) for row in decoded if row["doc_id"] == 77}) == 1


def test_encoding_depends_on_seed_but_not_partitioning(spark, vocabulary):
    docs = make_documents(spark, [generate_text(4, 80)] * 4)
    runs = [
        encode_pieces(df, vocabulary, seed=seed)
        for df, seed in ((docs, 1), (docs.coalesce(1), 1), (docs, 2))
    ]
    baseline, coalesced, reseeded = (
        {row["doc_id"]: tuple(row["piece_ids"]) for row in collect_rows(run)}
        for run in runs
    )
    assert baseline == coalesced and len({*baseline.values(), *reseeded.values()}) == 8


def test_decode_skips_control_and_invalid_ids(spark, vocabulary, library):
    ids = [
        1,
        *library.encode("hello"),
        None,
        -5,
        10**6,
        library.piece_to_id("<0xFF>"),
        2,
    ]
    assert (
        decode_pieces(
            create_small_df(spark, [(ids,)], "piece_ids array<int>"), vocabulary
        )
        .first()
        .text
        == "hello\ufffd"
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        collect_rows(
            decode_pieces(
                encode_pieces(make_documents(spark, []), vocabulary), vocabulary
            )
        )
        == []
    )
