"""Tokenize documents into chunks of token ids that fit in a training sequence."""

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from heatgrade.llm.buffers import (
    lengths_to_offsets,
    pack_strings,
    concat_ranges,
    unpack_strings,
)
from heatgrade.llm.corpus import require, text_or_empty
from heatgrade.llm.word_encoder import supports_word_encoding, encode_by_word

ID_BYTES = 4

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_WORDS_PER_CALL = 256

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the ids into chunks of up to `max_length`.

    A chunk has `doc_id`, `start`, `length`, its document's `doc_tokens`, and `ids` as little-endian
    uint32 values. Null or empty text yields only `eos_id`. Every row is encoded, including
    duplicates and rows with a null id. Only the driver needs access to `tokenizer_path`.
    """
    require(max_length >= 1, "a piece must hold at least one id")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(definition)
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = -(-doc_tokens // max_length)
            doc_index = np.repeat(np.arange(len(batch)), chunk_counts)
            start = concat_ranges(0, chunk_counts) * max_length
            length = np.minimum(doc_tokens[doc_index] - start, max_length)
            chunk_ids = pack_strings(
                np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(length)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_index],
                    "ids": chunk_ids.cast(pa.binary()),
                }
            )

    texts = docs.select(docs["doc_id"].cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, _CHUNK_SCHEMA)


class BatchEncoder:
    """Encodes batches of text using a `tokenizers` JSON definition, without adding special tokens.

    A byte-level tokenizer never merges across a space that precedes a word. For these tokenizers,
    and for those that drop whitespace, each distinct word in a batch is encoded only once, which is
    several times faster on prose.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _splits_before_words(config)
        self._drops_white_space = supports_word_encoding(config)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        special_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[[*_UNICODE_SPACE_LEAD_BYTES, *special_lead_bytes]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null `texts` and the offsets of each text."""
        if self._drops_white_space:
            return encode_by_word(self._tokenizer, texts)
        if not self._by_word:
            return self._encode_each(texts)
        words, text_offsets = self._dictionary_of_words(texts)
        word_bytes, word_offsets = unpack_strings(words.dictionary)
        # Words are batched into tokenizer calls. A text's first word may have no leading space to
        # separate it from the previous word, so it starts a new call.
        first_words = words.indices.to_numpy()[text_offsets[text_offsets < len(words)]]
        call_offsets = np.unique(
            np.r_[word_offsets[::_WORDS_PER_CALL], word_offsets[[*first_words, -1]]]
        )
        ids, _ = self._encode_each(
            pack_strings(word_bytes, call_offsets).cast(pa.large_string())
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        encoded = pa.LargeListArray.from_arrays(id_offsets, ids).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]

    def _dictionary_of_words(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts before each space that is guaranteed to precede a word.

        Return the dictionary-encoded words and the index of each text's first word.
        """
        data, offsets = unpack_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._opens_word[data[1:]]
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_strings(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the tokenizer uses only the core allocated to this task.
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)
            for text in texts
        )
        ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate([np.empty(0, "<u4"), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )


def _splits_before_words(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_self_contained, definition["added_tokens"]))
    )


def _is_self_contained(token: dict) -> bool:
    content = token["content"]
    return (
        content.isascii()
        and " " not in content
        and not (token["lstrip"] or token["rstrip"])
    )
