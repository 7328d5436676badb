"""Fast encoders for published BPE vocabularies in the JSON format of the tokenizers library.

The token ids match that library's output with ``add_special_tokens=False`` and no truncation or
padding. BPE merging is delegated to tiktoken, which is several times faster and gives the same
result for any vocabulary whose ids follow its merge order.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. Training data
loaders read this format directly, and Spark can slice, hash and join it without unpacking.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from loadquay.llm.batches import sizes_to_offsets, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

# tiktoken's regex engine overflows on very long runs of whitespace.
_MAX_SAFE_RUN_LENGTH = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_MAX_SAFE_RUN_LENGTH}}}")
# Words of printable ASCII and Latin letters, which are unchanged by NFC normalization and have a
# single lowercase form. U+0130 is excluded because it lowercases to two code points.
_LATIN_WORD_PATTERN = r"^[\x21-\x7E\xA1-\x{12F}\x{131}-\x{17F}]+$"


def get_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], file_name))


class _Vocabulary:
    """A tokenizer file, read once. Tasks lazily build their lookup tables from its JSON."""

    def __init__(self, path: str) -> None:
        self._json = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._json)
        if not (_are_merges_in_id_order(config["model"]) and self._supports(config)):
            raise ValueError(
                f"{path} is not a vocabulary that {type(self).__name__} can encode"
            )
        added = config["added_tokens"]
        if any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(f"{path} has added tokens that depend on their neighbours")
        self._added = {token["content"]: token["id"] for token in added}
        self._splitter = config["pre_tokenizer"]

    def _supports(self, config: dict) -> bool:
        raise NotImplementedError

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        """Map the bytes of each regular token to its id. A space marks the end of a word."""
        # The file stores printable bytes as is, and the n-th other byte as code point 256 + n.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if byte not in printable), 256)
        )
        model = json.loads(self._json)["model"]
        word_suffix = model["end_of_word_suffix"] or " "
        return {
            token.replace(word_suffix, " ")
            .translate(byte_decoder)
            .encode("latin-1"): token_id
            for token, token_id in model["vocab"].items()
            if token not in self._added
        }


class ByteVocabulary(_Vocabulary):
    """Lossless byte-level BPE that supports decoding."""

    # The split pattern implied by the ByteLevel pre-tokenizer.
    _PIECES = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )

    def _supports(self, config: dict) -> bool:
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and all(
                pre_tokenizer.get(name) == value for name, value in expected.items()
            )
            and not any(
                re.search(r"\s", token["content"]) for token in config["added_tokens"]
            )
        )

    def encode(self, utf8: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids."""
        text = utf8.decode()
        if len(text) >= _MAX_SAFE_RUN_LENGTH and _LONG_WHITESPACE_PATTERN.search(text):
            return np.array(
                self._library.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
            )
        return self._merger.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        tokens = self._spellings.take(ids[ids < len(self._spellings)])
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), b"")
        return joined[0].as_py().decode(errors="replace")

    @cached_property
    def token_lengths(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return pc.binary_length(self._spellings).to_numpy()

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_bytes = {token_id: token for token, token_id in self._ranks.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        return pa.array([id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)])

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bytes",
            pat_str=self._PIECES,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )


class WordVocabulary(_Vocabulary):
    """Lowercase BPE that marks word ends and drops whitespace, so words encode independently."""

    def _supports(self, config: dict) -> bool:
        normalizers = (config["normalizer"] or {}).get("normalizers", [])
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        steps = [step["type"] for step in (*normalizers, *pre_tokenizers)]
        expected = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
        return steps == expected and bool(config["model"]["end_of_word_suffix"])

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Each distinct word is encoded only once."""
        words = split_words(texts)
        per_word = self._encode_words(words.distinct).take(words.codes)
        offsets = per_word.offsets.to_numpy()[words.offsets] * np.int32(
            TOKEN_ID_DTYPE.itemsize
        )
        ids = per_word.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
        for token in self._added:
            is_latin = pc.and_not(is_latin, pc.match_substring(words, token))
        is_latin = is_latin.to_numpy(zero_copy_only=False)
        fallback_ids = [
            self._library.encode(word, add_special_tokens=False).ids
            for word in words.filter(~is_latin).to_pylist()
        ]
        latin_ids = self._encode_latin(words.filter(is_latin))
        indices = (
            np.where(is_latin, is_latin.cumsum(), len(latin_ids) + (~is_latin).cumsum())
            - 1
        )
        return pa.concat_arrays(
            [latin_ids, pa.array(fallback_ids, latin_ids.type)]
        ).take(indices)

    def _encode_latin(self, words: pa.Array) -> pa.ListArray:
        """Encode all words in one call, with one word per line and a space after each pre-token."""
        split_pattern = self._splitter["pretokenizers"][0]["pattern"]["Regex"]
        lines = pc.replace_substring_regex(pc.utf8_lower(words), split_pattern, r"\0 ")
        text = "\n".join([*lines.to_numpy(zero_copy_only=False), ""])
        ids = self._merger.encode_to_numpy(text, allowed_special="all")
        is_newline = ids == self._ranks[b"\n"]
        offsets = sizes_to_offsets(np.diff(np.flatnonzero(is_newline), prepend=-1) - 1)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[~is_newline])

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=r"\n|[^ \n]+ ",
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _are_merges_in_id_order(model: dict) -> bool:
    if model["type"] != "BPE" or model["dropout"] or model["continuing_subword_prefix"]:
        return False
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ids = [model["vocab"][left + right] for left, right in pairs]
    return ids == sorted(set(ids))
