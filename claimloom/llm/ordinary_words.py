"""Identify common words that are unlikely to be names even when capitalized."""

import json
import re
from functools import cache

from claimloom.llm.pre_tokens import TokenizerFile

CASED_TOKENIZER = "byte_bpe_50k.json"


@cache
def ordinary_words(tokenizer_path: str = CASED_TOKENIZER) -> tuple[str, ...]:
    """Return words that are more often lowercase than capitalized in a byte-level BPE tokenizer's training corpus.

    Token ids are assigned in descending frequency order: ' support' comes long before ' Support', whereas
    ' maria' is missing or follows ' Maria'. The vocabulary encodes a space as 'Ġ'.
    """
    vocab = json.loads(TokenizerFile.read(tokenizer_path).content)["model"]["vocab"]
    words = (
        token[1:]
        for token in sorted(vocab, key=vocab.get)
        if re.fullmatch("Ġ[a-z]{3,}", token)
    )
    return tuple(
        word
        for word in words
        if vocab[f"Ġ{word}"] < vocab.get(f"Ġ{word.capitalize()}", len(vocab))
    )
