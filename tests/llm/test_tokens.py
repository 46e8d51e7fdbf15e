"""Tests for token counting and sequence packing against full-text encoding by the tokenizer libraries."""

import json
import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimloom.llm import packing, token_counts
from claimloom.llm.hash_table import HashTable
from claimloom.llm.packing import SumOfSquaresPacker, pack_documents
from claimloom.llm.pre_tokens import TOKENIZER_DIR_ENV_VAR, TokenizerFile
from claimloom.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
    packed_sequences,
)
from claimloom.llm.tasks import stored
from claimloom.llm.token_counts import count_tokens, build_token_count_cache
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    read_texts,
)

_PARTS = [
    *" " * 6,
    *"\n\t\r\x0b\x1c\x85\xa0 　▁.;'s1Σé́中😀",
    "the",
    "ing",
    "<s>",
    "<|endoftext|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("".join(Random(seed).choices(_PARTS, k=seed % 40)) for seed in range(3000)),
    prose(1, 5000),
]


def encode_with_library(name, texts):
    path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)
    inputs = [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(inputs)
    return [
        encoded.ids
        for encoded in Tokenizer.from_file(path).encode_batch(
            inputs, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, "byte_bpe_50k.json"]
)
def test_token_counts_match_tokenizer_library(spark, name):
    counts_df = count_tokens(make_documents_df(spark, TEXTS), name)
    assert collect_by_id(counts_df, "n_tokens") == list(
        map(len, encode_with_library(name, TEXTS))
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_first_tier_cache_size_is_bounded(spark):
    assert (
        build_token_count_cache(
            make_documents_df(spark, TEXTS), COUNTING_TOKENIZER, entries=50
        ).size
        == 50
    )


def test_cache_overflow_does_not_affect_results(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_PRE_TOKENS", 256)
    monkeypatch.setattr(packing, "CACHED_PRE_TOKENS", 256)
    monkeypatch.setattr(packing, "CACHED_IDS", 300)
    tokenizer = TokenizerFile.read(PACKING_TOKENIZER)
    texts = [prose(seed % 7, 30 * seed) for seed in range(20)]
    cache = packing._TokenIdCache(tokenizer)
    token_counts._get_worker_cache.cache_clear()
    for text, ids in zip(texts, encode_with_library(PACKING_TOKENIZER, texts)):
        assert cache.encode(pa.array([text]), 2)[0].tolist() == [*ids, 2]
        assert token_counts._pre_token_lengths(
            pa.array([text]), tokenizer, HashTable(0)
        )[1].sum() == len(ids)


def test_rejects_tokenizer_that_cannot_encode_pre_tokens_independently(tmp_path):
    config = json.loads(
        Path(os.environ[TOKENIZER_DIR_ENV_VAR], "byte_bpe_50k.json").read_text()
    )
    config["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    (tmp_path / "stripping.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        TokenizerFile.read(str(tmp_path / "stripping.json"))


def test_token_count_query_matches_tokenizer_library(spark, sample):
    texts = read_texts(sample)
    counts = map(len, encode_with_library(COUNTING_TOKENIZER, texts))
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in enumerate(counts)
    ]
    assert_rows_equal(document_token_counts(spark, sample), expected)


def test_each_placement_minimises_the_sum_of_squares():
    capacity, rng, level_counts = 12, Random(0), Counter()
    packer = SumOfSquaresPacker(capacity, 0)

    def simulate_add(level, length):
        updated_counts = level_counts - Counter([level]) + Counter([level + length])
        return Counter(
            {fill: count for fill, count in updated_counts.items() if fill < capacity}
        )

    for _ in range(1500):
        length = rng.choice([2, 3, 5, 7, 8, 12])
        candidates = [
            level for level in [0, *level_counts] if level + length <= capacity
        ]
        best = min(
            candidates,
            key=lambda level: (
                sum(n**2 for n in simulate_add(level, length).values()),
                -level,
            ),
        )
        assert packer.best_level(length) == best
        assert len(list(packer.add(0, np.zeros(length, np.uint32)))) == (
            best + length == capacity
        )
        level_counts = simulate_add(best, length)


def test_packer_flushes_incrementally_in_bounded_memory_when_no_documents_fit_together(
    monkeypatch,
):
    monkeypatch.setattr(packing, "OPEN_TOKENS", 2000)
    packer, sequences = SumOfSquaresPacker(100, 0.01), []
    for doc_id in range(210):
        flushed = list(packer.add(doc_id, np.arange(60)))
        sequences += flushed
        buffered_tokens = 60 * (doc_id + 1) - sum(
            len(chunk.ids) for sequence in sequences for chunk in sequence
        )
        assert (
            len(flushed) <= 1
            and buffered_tokens <= 2000
            and (doc_id < 20 or buffered_tokens > 1000)
        )
    sequences += packer.close()
    assert (
        len(sequences) <= 128
        and max(sum(len(chunk.ids) for chunk in sequence) for sequence in sequences)
        == 100
    )
    chunks = [chunk for sequence in sequences for chunk in sequence]
    packed_tokens = [
        (chunk.doc_id, *pair)
        for chunk in chunks
        for pair in enumerate(chunk.ids, chunk.start)
    ]
    assert sorted(packed_tokens) == [
        (doc_id, i, i) for doc_id in range(210) for i in range(60)
    ]


def assert_packed(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert (
            chunk["offset"] == sum(sequences[chunk["sequence_id"]])
            and chunk["length"] > 0
        )
        sequences[chunk["sequence_id"]].append(chunk["length"])
    sequence_lengths = list(map(sum, sequences.values()))
    assert max(sequence_lengths) == capacity and sum(
        sequence_lengths
    ) > 0.99 * capacity * len(sequence_lengths)


def test_documents_can_be_reconstructed_from_packed_chunks(spark):
    packed_df = pack_documents(
        make_documents_df(spark, TEXTS, 3), PACKING_TOKENIZER, 2, sequence_tokens=64
    )
    chunks = packed_df.coalesce(1).toArrow().to_pylist()
    assert_packed(chunks, 64)
    reconstructed = [[] for _ in TEXTS]
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        assert chunk["start"] == len(reconstructed[chunk["doc_id"]])
        reconstructed[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    assert reconstructed == [
        [*ids, 2] for ids in encode_with_library(PACKING_TOKENIZER, TEXTS)
    ]


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs = make_documents_df(spark, TEXTS[:300], 1)
    reordered = docs.sortWithinPartitions("text")
    assert_rows_equal(
        *(
            pack_documents(stored(df), PACKING_TOKENIZER, 2, sequence_tokens=64)
            for df in (docs, reordered)
        )
    )


def test_packing_query_covers_all_tokens_with_few_splits(spark, sample):
    tokens = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_library(PACKING_TOKENIZER, read_texts(sample))
    ]
    chunks = packed_sequences(spark, sample).toArrow().to_pylist()
    assert_packed(chunks, 4096)
    for chunk in chunks:
        doc_tokens = tokens[chunk["doc_id"]]
        assert chunk["doc_tokens"] == len(doc_tokens)
        assert chunk["ids_crc32"] == crc32(
            doc_tokens[chunk["start"] : chunk["start"] + chunk["length"]].tobytes()
        )
    assert sum(chunk["length"] for chunk in chunks) == sum(map(len, tokens))
    assert len(chunks) < 1.2 * len(tokens)
