"""Tokenizers that expose the byte sequence of each token."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

from linked_facets.llm.tokens import SPLIT_PATTERN

# SentencePiece's placeholder for a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Short texts in Latin, Greek or Cyrillic script with general punctuation. No recent version of
# Unicode has changed these characters, so all libraries pre-tokenize such texts identically.
_COMMON_TEXT_PATTERN = re.compile(r"[\x00-\u052f\u2000-\u206f]{,4096}")


@dataclass(frozen=True)
class Tokenizer:
    """`encode` expects text with a leading space; `spellings` maps each token id to its bytes."""

    encode: Callable[[str], list[int]]
    spellings: list[bytes]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized to executors and loaded there with `open`.

    A `.json` file is loaded as a Hugging Face `tokenizers` byte-level BPE, and any other file as a
    SentencePiece model.
    """

    name: str
    content: bytes

    @staticmethod
    def read(file: str) -> "Vocabulary":
        """Read a file on the driver. A bare file name is resolved against `TOKENIZER_DIR`."""
        path = (
            Path(file)
            if os.path.dirname(file)
            else Path(os.getenv("TOKENIZER_DIR", ""), file)
        )
        return Vocabulary(path.name, path.read_bytes())

    def open(self) -> Tokenizer:
        """Load the tokenizer, raising `ValueError` if any token spans multiple words."""
        tokenizer = (
            _load_byte_level_tokenizer if self.name.endswith(".json") else _pieces
        )(self.content)
        if any(
            b" " in token.lstrip(b" \t\r\n\xc2\xa0") for token in tokenizer.spellings
        ):
            raise ValueError(f"{self.name} has tokens that span several words")
        return tokenizer


def _load_byte_level_tokenizer(content: bytes) -> Tokenizer:
    # Spark allocates one core per task, so disable the library's own multithreading.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = tokenizers.Tokenizer.from_buffer(content)
    is_byte_level = isinstance(model.decoder, tokenizers.decoders.ByteLevel)
    if not is_byte_level or model.model.end_of_word_suffix:
        raise ValueError(
            "only the entries of a plain byte-level vocabulary spell their bytes"
        )
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()

    # Visible Latin-1 bytes map to themselves; the rest map to consecutive code points from 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    tokens = (
        model.id_to_token(token_id) or "" for token_id in range(model.get_vocab_size())
    )
    token_bytes = [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]
    tiktoken_encoding = _try_build_tiktoken_encoding(json.loads(content), token_bytes)

    def encode(text: str) -> list[int]:
        if tiktoken_encoding and _COMMON_TEXT_PATTERN.fullmatch(text):
            return tiktoken_encoding.encode_ordinary(text)
        return model.encode_batch_fast([text], add_special_tokens=False)[0].ids

    return Tokenizer(encode, token_bytes)


def _try_build_tiktoken_encoding(
    config: dict, token_bytes: list[bytes]
) -> tiktoken.Encoding | None:
    """Build an equivalent, several times faster encoder if token ids can serve as merge ranks."""
    pre_tokenizer = config["pre_tokenizer"]
    vocab = config["model"]["vocab"]
    merged_ids = [
        vocab["".join(merge).replace(" ", "")] for merge in config["model"]["merges"]
    ]
    is_plain_bpe = pre_tokenizer.get("use_regex") and not config["normalizer"]
    special_flags = {token["id"]: token["special"] for token in config["added_tokens"]}
    if not (
        is_plain_bpe
        and all(special_flags.values())
        and merged_ids == sorted(set(merged_ids))
    ):
        return None
    ranks = {
        token_bytes[token_id]: token_id
        for token_id in vocab.values()
        if token_id not in special_flags
    }
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _pieces(content: bytes) -> Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    # SentencePiece prepends a space. Absorb it with a dummy word, then strip that word's tokens.
    n_prefix_tokens = len(model.encode("a"))

    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(SPACE_MARK, " ").encode()

    token_bytes = [id_to_bytes(token_id) for token_id in range(model.get_piece_size())]
    return Tokenizer(
        lambda text: model.encode("a" + text)[n_prefix_tokens:], token_bytes
    )
