"""Encode batches of text into token ids using a Hugging Face ``tokenizers`` definition."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from placefill.llm import numerics

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# Bytes that map to themselves in byte-level vocabularies. The rest map to consecutive code points from U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Possible second-to-last bytes in the UTF-8 encoding of a non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Much longer runs of whitespace overflow the stack in tiktoken's regex engine.
_MAX_WORD_BYTES = 10_000
_ENCODE_BATCH_SIZE = 512


class Encoder:
    """Produces the same ids as tokenizing full texts, without added special tokens, padding or truncation.

    A plain byte-level BPE tokenizer never merges across the space after a word, so each batch is split at those
    spaces and each distinct segment is encoded once. Ordinary words are encoded in one ``tiktoken`` call using the
    tokenizer's merges, and the remaining segments by the tokenizer itself. Other tokenizers encode full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(tokenizer_json)
        self._words = _WordEncoder(config) if _is_plain_byte_level(config) else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their concatenated token ids and per-text token counts."""
        encoded = self._word_by_word(texts) if self._words else self._one_by_one(texts)
        return encoded.values.to_numpy(), encoded.value_lengths().to_numpy()

    def _word_by_word(self, texts: pa.Array) -> pa.LargeListArray:
        data, text_offsets = numerics.utf8_bytes(texts)
        space_offsets = np.flatnonzero(data == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets] = _follows_non_whitespace(data, space_offsets)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        distinct = segments.dictionary
        is_word = self._words.accepts(segments.dictionary)
        encoded_parts = self._words.encode(distinct.filter(is_word)), self._one_by_one(
            distinct.filter(~is_word)
        )
        encoded_indices = (
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )
        encoded = pa.concat_arrays(encoded_parts).take(
            encoded_indices[segments.indices.to_numpy()]
        )
        return pa.LargeListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(boundaries, text_offsets)),
            encoded.values,
        )

    def _one_by_one(self, strings: pa.Array) -> pa.LargeListArray:
        ids, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            batch = strings.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            counts.extend(map(len, encoded))
        return pa.LargeListArray.from_arrays(
            numerics.lengths_to_offsets(np.array(counts, np.int64)), np.concatenate(ids)
        )


class _WordEncoder:
    """Encodes segments that start with a space and end with a word, which tokenize the same when concatenated."""

    def __init__(self, config: dict):
        byte_decoder = dict(
            enumerate(
                (byte for byte in range(0x100) if byte not in _VISIBLE_BYTES), 0x100
            )
        )
        self._added = {token["content"] for token in config["added_tokens"]}
        bpe_vocab = (
            (token, rank)
            for token, rank in config["model"]["vocab"].items()
            if token not in self._added
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in bpe_vocab
        }
        self._encoding = tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int32)

    def accepts(self, strings: pa.Array) -> np.ndarray:
        """Return a boolean mask of the strings that :meth:`encode` supports. The strings must be non-empty."""
        data, offsets = numerics.utf8_bytes(strings)
        is_supported = (data[offsets[:-1]] == ord(" ")) & _follows_non_whitespace(
            data, offsets[1:]
        )
        for token in self._added:
            is_supported &= ~pc.match_substring(strings, token).to_numpy(
                zero_copy_only=False
            )
        return is_supported & (np.diff(offsets) <= _MAX_WORD_BYTES)

    def encode(self, words: pa.Array) -> pa.LargeListArray:
        data, offsets = numerics.utf8_bytes(words)
        ids = self._encoding.encode_to_numpy(str(data, "utf-8"))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(
                numerics.lengths_to_offsets(self._token_bytes[ids]), offsets
            ),
            ids,
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Check that the tokenizer is byte-level BPE with only standard pre-tokenization and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        ),
    ]
    if any(unsupported_options):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions whose preceding character is definitely not whitespace."""
    last_byte, penultimate_byte = (
        data.take(positions - offset, mode="clip") for offset in (1, 2)
    )
    return (last_byte > ord(" ")) & ~(
        (last_byte >= 0x80)
        & np.isin(penultimate_byte, _UNICODE_SPACE_BYTES, kind="sort")
    )
