"""Fast encoding for tokenizers that drop whitespace and never merge across it."""

import string
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from heatgrade.llm.buffers import (
    lengths_to_offsets,
    pack_strings,
    find_runs,
    split_batch,
    unpack_strings,
)

# Components of a `tokenizers` definition that are known to process each word independently.
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# There is always a token boundary between a letter and a following punctuation mark from this set.
_PUNCTUATION = ".,;:!?"

_IS_SPACE, _IS_LETTER, _IS_MARK = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.whitespace, string.ascii_letters, _PUNCTUATION)
)

_NON_LETTER_SENTINEL = " "
_BATCH_BYTES = 1 << 20


def supports_word_encoding(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    normalizers = (config["normalizer"] or {}).get(
        "normalizers", [config["normalizer"]]
    )
    return (
        all(step in _NORMALIZERS for step in normalizers)
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            token["content"].startswith("<")
            and set(token["content"]).isdisjoint(string.whitespace + _PUNCTUATION)
            for token in config["added_tokens"]
        )
    )


def encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated ids and offsets of non-null texts, encoding each distinct word once."""
    batches = split_batch(pa.record_batch({"text": texts}), "text", _BATCH_BYTES)
    word_lists = pa.chunked_array(
        (_split_words(batch["text"]) for batch in batches), pa.list_(pa.string())
    )
    word_lists = word_lists.combine_chunks()
    words = word_lists.values.dictionary_encode()
    encoded = _encode_words(tokenizer, words.dictionary).take(words.indices)
    return (
        encoded.values.to_numpy(),
        encoded.offsets.to_numpy()[word_lists.offsets.to_numpy()],
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    data, offsets = unpack_strings(texts)
    in_word = ~_IS_SPACE[data]
    punct_idx = np.flatnonzero(_IS_MARK[data])
    starts, ends = find_runs(
        in_word, np.r_[offsets, punct_idx[_IS_LETTER[data[punct_idx - 1]]]]
    )
    words = (
        pack_strings(data[in_word], lengths_to_offsets(ends - starts))
        .cast(pa.binary())
        .view(pa.string())
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), words)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.LargeListArray:
    """Encode each word; words of only cased letters skip pre-tokenization and go to the model."""
    char_map = _CharNormalizationMap(tokenizer)
    model_tokenize = tokenizer.model.tokenize
    ids, offsets = array("I"), array("q", [0])
    for word in words.to_numpy(zero_copy_only=False):
        normalized = word.translate(char_map)
        if _NON_LETTER_SENTINEL in normalized:
            ids.extend(tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            ids.extend([token.id for token in model_tokenize(normalized)])
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


class _CharNormalizationMap(dict):
    """Lazy `str.translate` table from cased letters to their context-independent model input."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, code_point: int) -> str:
        normalized = self._tokenizer.normalizer.normalize_str("a" + chr(code_point))
        (pre_token, _), *rest = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            normalized
        )
        is_plain_letter = (
            unicodedata.category(chr(code_point)) in ("Ll", "Lu") and not rest
        )
        return self.setdefault(
            code_point, pre_token[1:] if is_plain_letter else _NON_LETTER_SENTINEL
        )
