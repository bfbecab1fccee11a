"""Encode batches of text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from daybook.llm.batches import (
    slice_by_budget,
    from_bytes,
    lengths_to_offsets,
    to_bytes,
)
from daybook.llm.word_cache import WordCache

# Total bytes of words cached per worker, which is about a million words.
_REMEMBERED_BYTES = 12 << 20
_BYTES_PER_CALL = 2048
# A rare single-token word that delimits words encoded in the same call.
_SEPARATOR = " ~ "

# Normalization and pre-tokenization steps of the CLIP family of end-of-word BPE tokenizers.
_CLIP_UNITS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_STEPS = (
    normalizers.Sequence(
        [
            normalizers.NFC(),
            normalizers.Replace(Regex(r"\s+"), " "),
            normalizers.Lowercase(),
        ]
    ),
    pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(_CLIP_UNITS), "removed", invert=True),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    ),
)
# NFC never composes two letters below this code point, which covers scripts from Latin to Arabic.
_LETTERS_END = 0x800

# The concatenated token ids of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]


class Encoder:
    """Encodes texts without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Encoded:
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: list[str]) -> Encoded:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        id_arrays = [np.array(encoding.ids, np.int32) for encoding in encodings]
        return np.concatenate(id_arrays), np.fromiter(map(len, id_arrays), np.int64)


class WordEncoder(Encoder):
    """Caches the token ids of each distinct word, which makes encoding several times faster.

    The ids match ``Encoder`` if the tokenizer drops whitespace, as end-of-word BPE and WordPiece
    do, but not for byte-level BPE, whose tokens begin with a space.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._separator, _ = self._encode_each([_SEPARATOR])
        self._spellings = _letter_spellings(self._tokenizer)
        letters = "".join(map(chr, self._spellings))
        self._plain_word = re.compile(
            f"([{letters}]+)([.,;:!?]*)" if letters else "(?!)"
        )
        self._cache = WordCache(self._encode_words, _REMEMBERED_BYTES)

    def encode(self, texts: pa.Array) -> Encoded:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids, token_counts = from_bytes(self._cache.values_of(words.flatten()), np.int32)
        return ids, np.diff(lengths_to_offsets(token_counts)[words.offsets.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids serialized as bytes."""
        word_array = words.to_numpy(zero_copy_only=False)
        ids, token_counts = self._encode_plain(word_array.tolist())
        fallback_indices = np.flatnonzero(token_counts == 0)
        batches = slice_by_budget(
            pc.binary_length(words).to_numpy()[fallback_indices], _BYTES_PER_CALL
        )
        fallback_encodings = (
            self._encode_together(word_array[fallback_indices[batch]].tolist())
            for batch in batches
        )
        take_indices = np.arange(len(words))
        take_indices[fallback_indices] = len(words) + np.arange(len(fallback_indices))
        return to_bytes(
            *map(np.concatenate, zip((ids, token_counts), *fallback_encodings))
        ).take(take_indices)

    def _encode_plain(self, words: list[str]) -> Encoded:
        """Pass alphabetic words and their trailing punctuation directly to the tokenizer's model.

        Normalization and pre-tokenization cost more than the model. Other words get no ids here.
        """
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for match in map(self._plain_word.fullmatch, words):
            if match:
                letters, punctuation = match.groups()
                ids += [
                    token.id for token in tokenize(letters.translate(self._spellings))
                ]
                if punctuation:
                    ids += [token.id for token in tokenize(punctuation)]
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.diff(offsets)

    def _encode_together(self, words: list[str]) -> Encoded:
        """Encode in one call to halve the cost, or per word if any word contains the separator."""
        ids, _ = self._encode_each([_SEPARATOR.join([*words, ""])])
        separator_indices = np.flatnonzero(np.isin(ids, self._separator, kind="sort"))
        if len(separator_indices) != len(words):
            return self._encode_each(words)
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )


def _letter_spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letters to their pre-tokenized form; empty unless letter runs are known not to split."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    # Added tokens can match inside any word, but no plain word contains a tag like <|endoftext|>.
    if repr((normalizer, pre_tokenizer)) != repr(_CLIP_STEPS) or not all(
        "<" in tag for tag in added_tokens
    ):
        return {}
    translation_table = {}
    for letter in filter(str.isalpha, map(chr, range(_LETTERS_END))):
        (pre_token, _), *rest = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(f"a{letter}a")
        )
        if not rest:
            translation_table[ord(letter)] = pre_token[1:-1]
    return translation_table


def choose_token_dtype(tokenizer_json: str, end_id: int) -> np.dtype:
    """Return uint16 if all vocabulary ids and ``end_id`` fit in it, otherwise int32."""
    ids = [end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()]
    return np.dtype("<u2" if min(ids) >= 0 and max(ids) < 1 << 16 else "<i4")


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str, word_by_word: bool) -> Encoder:
    """Return an encoder that is cached per Python worker and reused across tasks."""
    return WordEncoder(tokenizer_json) if word_by_word else Encoder(tokenizer_json)
