"""Test transducer-based encoding and token decoding against the Hugging Face ``tokenizers`` library."""

import os
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimloom.llm.byte_bpe import ByteBpe
from claimloom.llm.encoding import (
    Lexicon,
    compile_lexicon,
    decode_ids,
    encode_batch,
    encode_texts,
    find_frequent_words,
)
from claimloom.llm.pre_tokens import TokenizerFile
from claimloom.llm.queries import (
    ENCODING_TOKENIZER,
    PACKING_TOKENIZER,
    token_round_trips,
)
from claimloom.llm.transducer import Transducer
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    read_texts,
)

PIECES = [
    *"ast'md1 .\n\t\r\x0b\x1c\x85\xa0 é中²٣😀́\x00",
    *("re", "ve", "ll", "'s", "  ", " the", "<|endoftext|>", "<|", "ing"),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], ENCODING_TOKENIZER)
    )


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(TokenizerFile.read(ENCODING_TOKENIZER).content)


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_with_bpe(texts, bpe, lexicon):
    ids, offsets = encode_batch(pa.array(texts, pa.string()), bpe, lexicon)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("seed", range(20))
def test_transducer_is_minimal_and_maps_only_compiled_words(seed):
    rng = Random(seed)

    def generate_word():
        return bytes(rng.choices(b"\x00a?@\xc3", k=rng.randint(1, 4)))

    entries = {
        generate_word(): rng.choices([0, 7], k=rng.randint(1, 3))
        for _ in range(rng.randint(1, 80))
    }
    transducer = Transducer.compile(entries)
    lookup_words = [*entries, *(generate_word() for _ in range(50)), b""]
    assert transducer.look_up(pa.array(lookup_words)).to_pylist() == [
        entries.get(word) for word in lookup_words
    ]

    def get_residual(prefix):
        ids_by_suffix = {
            word[len(prefix) :]: ids
            for word, ids in entries.items()
            if word.startswith(prefix)
        }
        common_prefix_len = len(os.path.commonprefix(list(ids_by_suffix.values())))
        return frozenset(
            (suffix, tuple(ids[common_prefix_len:]))
            for suffix, ids in ids_by_suffix.items()
        )

    residuals = {
        get_residual(word[:length])
        for word in entries
        for length in range(len(word) + 1)
    }
    assert transducer.n_states == len(residuals) + 1


def test_memory_mapped_transducer_is_zero_copy(tmp_path):
    (tmp_path / "lexicon").write_bytes(
        Transducer.compile({b"walking": [1, 9], b"talking": [2, 9]}).to_bytes()
    )
    transducer = Transducer.mapped(str(tmp_path / "lexicon"))
    assert transducer.look_up(
        pa.array([b"talking", b"talk", b"walkings"])
    ).to_pylist() == [[2, 9], None, None]
    assert transducer.n_states == len("walking") + 2
    assert not any(array.flags.owndata or array.flags.writeable for array in transducer)


def test_known_words_use_token_ids_from_lexicon(bpe, library):
    fake_lexicon = Transducer.compile({b" two": [7, 8]})
    one_ids, _, three_ids = encode_with_library(library, ["one", " two", " three"])
    assert encode_with_bpe(["one two three"], bpe, fake_lexicon) == [
        [*one_ids, 7, 8, *three_ids]
    ]


@pytest.mark.parametrize("seed", range(5))
def test_edge_case_encoding_matches_library_with_and_without_lexicon(
    bpe, library, seed
):
    rng = Random(seed)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(1500)]
    texts += [
        "".join(map(chr, rng.sample(code_points, 1500)))
        for code_points in (range(0xD800), range(0xE000, 0x33000))
    ]
    texts += [
        "".join(rng.choices("aetn", k=5000)),
        "=" * 999,
        " " * 777 + "x",
        "1" * 48,
        "1" * 49,
    ]
    words = bpe.words(pa.array(texts[:500]))[0].unique()
    for entries in ({}, dict(zip(words.to_pylist(), bpe.merge(words).to_pylist()))):
        assert encode_with_bpe(
            texts, bpe, Transducer.compile(entries)
        ) == encode_with_library(library, texts)


def test_decoding_arbitrary_ids_matches_library(spark, library):
    rng = Random(1)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(doc_id % 9)]
        for doc_id in range(300)
    ] + [[50_256]]
    input_df = make_df(
        spark,
        "doc_id long, ids binary",
        [*enumerate(map(packed, id_lists)), (len(id_lists), None)],
    )
    expected = library.decode_batch(id_lists, skip_special_tokens=False)
    assert collect_by_id(decode_ids(input_df, ENCODING_TOKENIZER), "decoded_text") == [
        *expected,
        "",
    ]


def test_round_trip_preserves_edge_case_and_long_texts(spark, library):
    texts = [*EDGE_CASE_TEXTS, prose(1, 150_000)]
    docs_df = make_documents_df(spark, texts)
    encoded_df = encode_texts(
        docs_df, ENCODING_TOKENIZER, compile_lexicon(docs_df, ENCODING_TOKENIZER, 50)
    )
    result_df = decode_ids(encoded_df, ENCODING_TOKENIZER).select(
        "ids", "n_tokens", "decoded_text"
    )
    assert_rows_equal(
        result_df,
        [
            (packed(ids), len(ids), text or "")
            for text, ids in zip(texts, encode_with_library(library, texts))
        ],
    )


def test_frequent_word_counts_cover_all_texts_within_error_bound(spark, bpe):
    texts = [prose(seed, 60_000) for seed in range(3)] + [" late" * 9000]
    exact_counts = Counter(bpe.words(pa.array(texts))[0].to_pylist())
    frequent_words = find_frequent_words(
        make_documents_df(spark, texts), ENCODING_TOKENIZER, 40
    ).toArrow()
    approx_counts = dict(
        zip(frequent_words["word"].to_pylist(), frequent_words["times"].to_pylist())
    )
    assert len(approx_counts) <= 40 and b" late" in approx_counts
    assert all(
        0 <= count - approx_counts.get(word, 0) < exact_counts.total() / 40
        for word, count in exact_counts.items()
    )


def test_rejects_unsupported_tokenizer_and_mismatched_lexicon(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(make_documents_df(spark, ["a"]), PACKING_TOKENIZER)
    with pytest.raises(ValueError, match="another tokenizer"):
        encode_texts(
            make_documents_df(spark, ["a"]),
            ENCODING_TOKENIZER,
            Lexicon("lexicon.arrow", "other"),
        )


def test_token_round_trips_query_matches_library(spark, sample, library):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(library.decode(ids, False).encode()).hexdigest(),
        )
        for doc_id, ids in enumerate(encode_with_library(library, read_texts(sample)))
    ]
    assert_rows_equal(token_round_trips(spark, sample), expected)
