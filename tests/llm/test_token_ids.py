"""Tests for encoding, token files and packing against the tokenizers library run on full texts."""

import json
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirewood.llm import bpe, packing, queries, token_files, tokenizing
from hirewood.llm.arrays import byte_values, list_array
from hirewood.llm.bpe_model import BpeMerger, WordSplitter
from hirewood.llm.elias_fano import EliasFano
from hirewood.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from hirewood.llm.transducer import Transducer
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import make_documents_df, make_random_text

FRAGMENTS = [*" \n\t\r'.,<1aéİΣẞſ ́ ", "  ", "\n\n", "'s", "The", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
)


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_with_library(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def checksum_token_ids(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@cache
def piece_tokenizer(name):
    return tokenizing.PieceTokenizer(Path(resolve_tokenizer_path(name)).read_text())


@cache
def word_model():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text()
    )
    lexicon = {
        word.encode(): encode_with_library(WORD_TOKENIZER, word)
        for word in ("the", "a", "aé", ".")
    }
    return (
        WordSplitter(tokenizer_config),
        Transducer.compile(lexicon),
        BpeMerger(tokenizer_config),
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=150)
@given(texts=TEXTS)
def test_cached_piece_encoding_matches_full_text_encoding(name, texts):
    ids = list_array(*piece_tokenizer(name).encode(pa.array(texts, pa.string()), 7))
    assert ids.to_pylist() == [[*encode_with_library(name, text), 7] for text in texts]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 20)
    for text in (
        make_random_text(1, 50),
        make_random_text(2, 50),
        make_random_text(1, 60),
    ):
        ids, _ = piece_tokenizer(BYTE_TOKENIZER).encode(pa.array([text]), 0)
        assert ids[:-1].tolist() == encode_with_library(BYTE_TOKENIZER, text)


def test_rejects_tokenizer_that_cannot_split_at_word_boundaries():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text()
    )
    tokenizer_config["normalizer"] = {
        "type": "Strip",
        "strip_left": True,
        "strip_right": True,
    }
    with pytest.raises(ValueError, match="across words"):
        tokenizing.PieceTokenizer(json.dumps(tokenizer_config))


@settings(deadline=None, max_examples=150)
@given(texts=TEXTS)
def test_lexicon_and_bpe_merges_match_library_encoding(texts):
    ids = bpe.encode_texts(pa.array(texts, pa.string()), *word_model())
    assert ids.to_pylist() == [
        encode_with_library(WORD_TOKENIZER, text) for text in texts
    ]


def test_encoding_matches_library_across_latin_characters_and_word_lengths():
    texts = [
        f"a{chr(code_point)} {chr(code_point)}b! {chr(code_point)}"
        for code_point in range(0x250)
    ]
    texts += [
        make_random_text(size, 30).replace(" ", "")[:size] + " " + "a" * size
        for size in range(1, 120)
    ]
    ids = bpe.encode_texts(pa.array(texts), *word_model())
    assert ids.to_pylist() == [
        encode_with_library(WORD_TOKENIZER, text) for text in texts
    ]


@given(
    lexicon=st.dictionaries(
        st.text("abc", min_size=1, max_size=5), st.lists(st.integers(0, 3), max_size=4)
    ),
    others=st.lists(st.text("abcd", max_size=6)),
)
def test_transducer_accepts_exactly_the_lexicon_words(lexicon, others):
    transducer = Transducer.compile(
        {word.encode(): ids for word, ids in lexicon.items()}
    )
    query_words = [*lexicon, *others]
    matched_indices, ids, bounds = transducer.look_up(
        *byte_values(pa.array(query_words, pa.string()))
    )
    assert matched_indices.tolist() == [
        i for i, word in enumerate(query_words) if word in lexicon
    ]
    assert list_array(ids, bounds).to_pylist() == [
        lexicon[query_words[i]] for i in matched_indices
    ]


def test_transducer_shares_suffixes_and_loads_from_file(tmp_path):
    lexicon = {
        bytes([first_byte]) + b"ing": [first_byte, 9] for first_byte in b"bdkrsw"
    }
    path = tmp_path / "lexicon.fst"
    path.write_bytes(Transducer.compile(lexicon).to_bytes())
    transducer = Transducer.map_file(str(path))
    assert len(transducer.arc_keys) == len("bdkrsw") + len("ing") + 1
    assert transducer.look_up(*byte_values(pa.array(["ring"])))[1].tolist() == [
        ord("r"),
        9,
    ]


def test_round_trip_digests_match_library(spark, mixed_dir, mixed_rows):
    def build_expected_row(doc_id, text):
        ids = encode_with_library(WORD_TOKENIZER, text)
        decoded = library(WORD_TOKENIZER).decode(ids, skip_special_tokens=False)
        texts = " ".join(map(str, ids)), decoded
        return doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    expected = Counter(
        build_expected_row(doc_id, text) for doc_id, text, _ in mixed_rows
    )
    assert (
        Counter(to_sorted_tuples(queries.bpe_round_trip(spark, mixed_dir))) == expected
    )


def test_encoding_without_lexicon_matches_library_and_can_be_decoded(spark):
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    encoded_df = bpe.encode_documents(
        make_documents_df(spark, [(1, "Hi there!"), (2, None)], 1), tokenizer_path, 0
    )
    ids_col = F.when(F.col("doc_id") == 1, F.col("ids"))
    decoded_df = encoded_df.select(
        "doc_id", "ids", bpe.decode_ids(ids_col, tokenizer_path)
    )
    expected_ids = encode_with_library(WORD_TOKENIZER, "Hi there!")
    assert to_sorted_tuples(decoded_df) == [
        (1, expected_ids, "hi</w> there</w> !</w>"),
        (2, [], None),
    ]


@given(data=st.data(), bits=st.integers(0, 63), count=st.integers(0, 700))
def test_elias_fano_select_returns_requested_range(data, bits, count):
    values = np.sort(
        np.random.default_rng(count).integers(-(2**bits), 2**bits - 1, count)
    )
    encoded = EliasFano.from_buffer(memoryview(EliasFano.encode(values).to_bytes()))
    start = data.draw(st.integers(0, count))
    stop = data.draw(st.integers(start, count))
    assert encoded.select(start, stop).tolist() == values[start:stop].tolist()


def test_elias_fano_uses_about_log2_mean_length_plus_two_bits_per_boundary():
    bounds = np.cumsum(np.random.default_rng(0).integers(1, 2048, 100_000))
    assert 8 * len(EliasFano.encode(bounds).to_bytes()) / len(bounds) < 10 + 2.2


def test_token_files_round_trip_all_documents_in_id_order(spark, mixed_dir, mixed_rows):
    stored_rows = (
        queries.token_file_round_trip(spark, mixed_dir).orderBy("start").collect()
    )
    encoded_rows = [
        (doc_id, [*encode_with_library(WORD_TOKENIZER, text), 1])
        for doc_id, text, _ in mixed_rows
    ]
    expected = Counter(
        (doc_id, len(ids), checksum_token_ids(ids)) for doc_id, ids in encoded_rows
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in stored_rows)
        == expected
    )
    non_null_doc_ids = sorted(
        doc_id for doc_id, _ in encoded_rows if doc_id is not None
    )
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_doc_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]


def test_token_files_are_read_from_manifest_and_support_random_access(spark, tmp_path):
    rows = [(doc_id, make_random_text(doc_id, 40)) for doc_id in range(60)]
    output_dir = tmp_path / "my tokens"
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    docs = make_documents_df(spark, rows)
    manifest_df = token_files.write_token_files(
        docs, str(output_dir), tokenizer_path, 70_000, file_tokens=300
    )
    manifest_rows = manifest_df.orderBy("first_token").collect()
    (output_dir / "left-by-a-lost-task.tokens").write_bytes(b"cut off")
    assert len(manifest_rows) > 16
    assert token_files.read_token_files(spark, str(output_dir)).count() == len(rows)
    first_file = token_files.TokenFile.open(str(output_dir / manifest_rows[0].file))
    assert first_file.document(1).tolist() == [
        *encode_with_library(WORD_TOKENIZER, rows[1][1]),
        70_000,
    ]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, str(output_dir), tokenizer_path, 1)


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_packing_plan_assigns_all_pieces_with_bounded_pattern_count(histogram):
    patterns = packing.plan_packs(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            0
            < pattern.tokens
            == sum(length * count for length, count in pattern.runs)
            <= 32
        )
        packed_counts.update(
            {length: count * pattern.sequences for length, count in pattern.runs}
        )
    assert packed_counts == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_assigns_piece_to_shortest_pack():
    patterns = packing.plan_packs({8: 1, 6: 1, 2: 1}, 10)
    assert {pattern.runs for pattern in patterns} == {((8, 1),), ((6, 1), (2, 1))}


def test_packed_pieces_cover_documents_and_fill_sequences(spark, mixed_dir, mixed_rows):
    pieces = queries.packed_pieces(spark, mixed_dir).collect()
    expected = Counter()
    for doc_id, text, _ in mixed_rows:
        ids = [*encode_with_library(BYTE_TOKENIZER, text), 0]
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected[
                doc_id, start, len(piece), checksum_token_ids(piece), len(ids)
            ] += 1
    assert Counter(tuple(piece[:5]) for piece in pieces) == expected
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 0.97 * 1024 * len(sequence_lengths)


def test_pads_sequences_unless_length_is_power_of_two(cramped):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g h i j")]
    pieces_df = packing.pack_documents(
        make_documents_df(cramped, rows), resolve_tokenizer_path(BYTE_TOKENIZER), 16
    )
    sequences = (
        packing.assemble_sequences(pieces_df, 16, pad_id=300)
        .orderBy("n_tokens")
        .collect()
    )
    first_ids, second_ids = (
        encode_with_library(BYTE_TOKENIZER, text) for _, text in rows
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [*first_ids, 0],
        [*second_ids, 0, *[300] * 5],
    ]
