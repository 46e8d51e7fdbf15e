"""Encode texts as byte-level BPE token ids and decode them back to text.

The corpus's frequent words and their ids are compiled into a minimal transducer. Each executor fetches that
file once, and its workers memory-map it. Words missing from the lexicon are merged on the fly, so the lexicon
affects performance but never the resulting ids. No text is shuffled.
"""

from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import build_binary_array
from claimloom.llm.byte_bpe import SHORT_WORD_BYTES, ByteBpe
from claimloom.llm.pre_tokens import TokenizerFile
from claimloom.llm.tasks import map_slices, sanitize_text, with_computed_columns
from claimloom.llm.transducer import Transducer
from claimloom.operators.columns import aggregate
from claimloom.sources.storage import write_shared_file

LEXICON_WORDS = 1 << 15

# A task's buffered word counts may grow to this multiple of the lexicon size before they are pruned.
_SUMMARY_SLACK = 8


class Lexicon(NamedTuple):
    """A compiled transducer's file name in ``SparkFiles`` and the digest of its tokenizer."""

    file_name: str
    tokenizer_digest: str


def find_frequent_words(
    docs: DataFrame, tokenizer_path: str, max_words: int = LEXICON_WORDS
) -> DataFrame:
    """Return up to ``max_words`` frequent short words as binary ``word``, with a lower-bound count in ``times``.

    All texts are counted. Each task emits a Misra-Gries summary of at most ``max_words`` words, so a count is
    underestimated by less than 1 / ``max_words`` of the total word count.
    """
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_path)[0])

    def summarize_partition(batches):
        partial_counts = []
        for batch in batches:
            counts = pa.table(
                pc.value_counts(broadcast_bpe.value.words(batch["text"])[0]).flatten(),
                ["word", "times"],
            )
            partial_counts.append(
                counts.filter(
                    pc.less_equal(pc.binary_length(counts["word"]), SHORT_WORD_BYTES)
                )
            )
            if sum(map(len, partial_counts)) > _SUMMARY_SLACK * max_words:
                partial_counts = [_merge_heavy_hitters(partial_counts, max_words)]
        if partial_counts:
            yield [
                column.combine_chunks()
                for column in _merge_heavy_hitters(partial_counts, max_words).columns
            ]

    summaries_df = map_slices(
        docs.select(sanitize_text()), summarize_partition, "word binary, times long"
    )
    return (
        aggregate(summaries_df, ["word"], times="sum(times)")
        .orderBy(F.desc("times"), "word")
        .limit(max_words)
    )


def compile_lexicon(
    docs: DataFrame, tokenizer_path: str, max_words: int = LEXICON_WORDS
) -> Lexicon:
    """Compile the output of ``find_frequent_words`` to a file in shared storage and distribute it to the executors."""
    spark, (bpe, digest) = docs.sparkSession, _read(tokenizer_path)
    words = (
        find_frequent_words(docs, tokenizer_path, max_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    transducer = Transducer.compile(
        dict(zip(words.to_pylist(), bpe.merge(words).to_pylist()))
    )
    path = write_shared_file(spark, ".arrow", transducer.to_bytes())
    spark.sparkContext.addFile(path)
    return Lexicon(path.rpartition("/")[2], digest)


def encode_texts(
    docs: DataFrame, tokenizer_path: str, lexicon: Lexicon | None = None
) -> DataFrame:
    """Add ``ids``, the full text's token ids packed as little-endian uint32, and their count ``n_tokens``.

    Special tokens are not inserted, but any that appear in the text get their own id. Tied merges are applied
    leftmost first. ``lexicon`` must come from ``compile_lexicon`` with the same tokenizer, and is built from ``docs``
    by default. Null or empty texts have no ids. A worker needs memory of about 30 times its longest text's size.
    Returns one row per input row, including duplicates and null ids, so empty input gives empty output.
    Other columns are preserved unless an added column has the same name.
    """
    bpe, digest = _read(tokenizer_path)
    file_name, expected_digest = lexicon or compile_lexicon(docs, tokenizer_path)
    if expected_digest != digest:
        raise ValueError(
            f"the lexicon was compiled for another tokenizer than {tokenizer_path}"
        )
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode(texts):
        ids, offsets = encode_batch(
            texts, broadcast_bpe.value, _mmap_transducer(file_name)
        )
        return build_binary_array(
            ids.astype("<u4").view(np.uint8), 4 * offsets
        ), np.diff(offsets)

    return with_computed_columns(
        docs, encode, "ids binary, n_tokens long", sanitize_text()
    )


def decode_ids(df: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded_text`` by decoding the token ids in ``ids_col``, including special tokens.

    Null or empty ids decode to an empty string. Unknown ids are skipped, and partial characters become U+FFFD.
    Rows and other columns are preserved as in ``encode_texts``.
    """
    broadcast_bpe = df.sparkSession.sparkContext.broadcast(_read(tokenizer_path)[0])
    non_null_ids = F.coalesce(F.col(ids_col), F.lit(b""))
    return with_computed_columns(
        df,
        lambda encoded: [broadcast_bpe.value.decode(encoded)],
        "decoded_text string",
        non_null_ids,
    )


def encode_batch(
    texts: pa.Array, bpe: ByteBpe, lexicon: Transducer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of ``texts`` and each text's offset into them."""
    words, text_offsets = bpe.words(texts)
    words = words.dictionary_encode()
    lexicon_ids = lexicon.look_up(words.dictionary)
    is_missing = lexicon_ids.is_null().to_numpy(zero_copy_only=False)
    lookup_idx = np.where(
        is_missing,
        len(lexicon_ids) + np.cumsum(is_missing) - 1,
        np.arange(len(lexicon_ids)),
    )
    ids = pa.concat_arrays(
        [lexicon_ids, bpe.merge(words.dictionary.filter(is_missing))]
    ).take(lookup_idx[words.indices.to_numpy()])
    return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
        np.int64
    )


def _merge_heavy_hitters(partial_counts: list[pa.Table], max_words: int) -> pa.Table:
    """Sum ``partial_counts`` by word, then decrement all counts equally so at most ``max_words`` words remain."""
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("word", use_threads=False)
        .aggregate([("times", "sum")])
    )
    counts = totals["times_sum"].to_numpy()
    if len(counts) > max_words:
        counts = counts - np.partition(counts, -max_words - 1)[-max_words - 1]
    return pa.table({"word": totals["word"], "times": counts}).filter(counts > 0)


def _read(tokenizer_path: str) -> tuple[ByteBpe, str]:
    return _parse_tokenizer(TokenizerFile.read(tokenizer_path).content)


@lru_cache(maxsize=1)
def _parse_tokenizer(content: bytes) -> tuple[ByteBpe, str]:
    return ByteBpe(content), sha256(content).hexdigest()


@lru_cache(maxsize=1)
def _mmap_transducer(file_name: str) -> Transducer:
    return Transducer.mapped(SparkFiles.get(file_name))
