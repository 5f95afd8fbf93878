"""Byte-level BPE tokenization using a tiktoken rank file."""

import base64
import os
from collections.abc import Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from linked_facets.llm.arrays import iter_text_chunks, segment_sums

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's pre-tokenizer overflows its stack on a whitespace run of a million characters, so texts
# that could contain one are split in Python with the same pattern.
LONG_TEXT_THRESHOLD = 500_000
CHUNK_BYTES = 32 << 20
# A token id takes ten times more memory as a Python int than in Arrow, so emit ids in small batches.
ENCODED_BYTES = 1 << 20


def token_ids(text: Column | str, vocabulary: str | None = None) -> Column:
    """Return a text's token ids, or an empty array for null. Special tokens are treated as text.

    `vocabulary` is a file path on the driver and defaults to `DEFAULT_VOCABULARY` in `TOKENIZER_DIR`.
    """
    ranks = _read_ranks(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _Tokenizer(ranks)
        for texts in batches:
            yield from tokenizer.encode_all(texts)

    return encode(_sanitize_text(text))


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """Return the length of `token_ids`, several times faster by encoding each distinct word once."""
    ranks = _read_ranks(vocabulary)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _Tokenizer(ranks)
        for texts in batches:
            counts = [
                tokenizer.count(chunk) for chunk in iter_text_chunks(texts, CHUNK_BYTES)
            ]
            yield pa.chunked_array(counts, pa.int64()).combine_chunks()

    return count(_sanitize_text(text))


class _Tokenizer:
    def __init__(self, ranks: bytes):
        mergeable_ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        self._splitting_by = cache(
            partial(
                tiktoken.Encoding,
                "corpus",
                mergeable_ranks=mergeable_ranks,
                special_tokens={},
            )
        )
        self._encode = self._splitting_by(pat_str=SPLIT_PATTERN).encode_ordinary

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_TEXT_THRESHOLD:
            return self._encode(text)
        encode_piece = self._splitting_by(pat_str="(?s).+").encode_ordinary
        return [
            token
            for piece in regex.findall(SPLIT_PATTERN, text)
            for token in encode_piece(piece)
        ]

    def encode_all(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token ids of each text, in batches covering about `ENCODED_BYTES` of input."""
        for chunk in iter_text_chunks(texts, ENCODED_BYTES):
            yield pa.array(map(self.encode, chunk.to_pylist()), pa.list_(pa.int32()))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text by summing per-word counts, as a space before a word starts a token."""
        word_lists = pc.split_pattern(texts, " ")
        words = word_lists.flatten().dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        sizes = np.fromiter(
            (len(self.encode(" " + word)) for word in distinct_words), np.int64
        )
        tokens_per_word = sizes[words.indices.to_numpy()]
        tokens_per_word[offsets[:-1]] = [
            len(self.encode(w)) for w in pc.list_element(word_lists, 0).to_pylist()
        ]
        counts = segment_sums(tokens_per_word, offsets)

        # Per-word counts don't add up if a space precedes more whitespace or ends the text.
        irregular_space_pattern = r" (?:[\s\v\x85\pZ]|$)"
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, irregular_space_pattern)
        ).to_pylist():
            counts[row] = len(self.encode(texts[row].as_py()))
        return counts


def _read_ranks(vocabulary: str | None) -> bytes:
    if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary file, or its folder in TOKENIZER_DIR")
    return Path(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()


def _sanitize_text(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))
