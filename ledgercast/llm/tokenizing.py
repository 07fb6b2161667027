"""Encode full texts as token ids using a Hugging Face ``tokenizers`` definition file."""

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from ledgercast.llm.arrays import Ragged, to_ragged_bytes
from ledgercast.sources.storage import Folder

TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 500
# Latin, Greek and Cyrillic letters that are unchanged by NFC and lowercase to a single letter.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]"
# Digits and punctuation, which end a run of letters and never combine with it.
_NON_LETTER_PATTERN = r"[!-@\[-`{-~«»–-…]"
_STEM_SUFFIX_PATTERN = (
    f"^(?P<stem>{_LETTER_PATTERN}+)(?P<rest>{_NON_LETTER_PATTERN}.*)?$"
)
# Preprocessing used by CLIP-style tokenizers: each run of letters is lowercased and passed to the model separately.
_LETTER_RUN_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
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
        ],
    },
}


def load_tokenizer_definition(
    spark: SparkSession, filename: str, directory: str | None = None
) -> str:
    """Read a tokenizer file from ``directory``, which defaults to the local path in ``TOKENIZER_DIR``."""
    return Folder(
        spark, directory or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    ).read_text(filename)


class TextEncoder:
    """Encodes texts as little-endian uint32 token ids, without special tokens.

    If the tokenizer marks word ends and drops whitespace, a word's ids do not depend on its context. Each distinct
    word is then encoded only once per call, which is several times faster. Otherwise every text is encoded in full.

    If it also lowercases and splits off each run of letters, then ``Word``, ``word,`` and ``word's`` share the ids
    of their *stem*. Stems skip normalization and regex splitting, which cost more than the model itself.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        marks_word_ends = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self._by_word = marks_word_ends and not len(
            _encode_to_ids(self._tokenizer, [" \t\n\v\f\r"])
        )
        self._by_stem = self._by_word and _supports_stem_splitting(
            config := json.loads(definition)
        )
        if self._by_word:
            # Words never contain a newline, so a newline token can delimit many words in a single call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        if self._by_stem:
            self._stem_tokenizer = Tokenizer(self._tokenizer.model)
            byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
            self._stem_tokenizer.pre_tokenizer = Sequence(
                [WhitespaceSplit(), byte_level]
            )
            vocabulary = config["model"]["vocab"]
            suffix = config["model"]["end_of_word_suffix"]
            self._last_ids = np.array(
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            )

    def encode(self, texts: pa.ChunkedArray) -> Iterator[bytes]:
        """Yield each text's token ids (empty for null). Only one chunk at a time is expanded into words or ids."""
        texts = texts.fill_null("")
        if not self._by_word:
            yield from (
                _encode_to_ids(self._tokenizer, [text.as_py()]).tobytes()
                for text in texts
            )
            return
        word_lists = map(pc.ascii_split_whitespace, texts.chunks)
        offsets, dict_encoded = zip(
            *(
                (words.offsets.to_numpy(), words.flatten().dictionary_encode())
                for words in word_lists
            )
        )
        dict_encoded = pa.chunked_array(dict_encoded).unify_dictionaries()
        word_ids = (self._word_ids_by_stem if self._by_stem else self._word_ids)(
            dict_encoded.chunk(0).dictionary
        )
        for word_offsets, words in zip(offsets, dict_encoded.chunks):
            ids = to_ragged_bytes(word_ids.take(words.indices))
            yield from (
                row.tobytes()
                for row in Ragged(ids.values, ids.offsets[word_offsets]).rows()
            )

    def _word_ids_by_stem(self, words: pa.Array) -> pa.Array:
        """Encode each distinct stem and suffix once. A word without a stem is treated entirely as a suffix."""
        stems, suffixes = pc.extract_regex(words, _STEM_SUFFIX_PATTERN).flatten()
        stems = pc.utf8_lower(stems).dictionary_encode()
        suffixes = pc.coalesce(suffixes, words).dictionary_encode()
        stem_ids = self._stem_ids(stems.dictionary).take(stems.indices).fill_null(b"")
        suffix_ids = self._word_ids(suffixes.dictionary).take(suffixes.indices)
        return pc.binary_join_element_wise(
            stem_ids, suffix_ids, pa.scalar(b"", pa.large_binary())
        )

    def _stem_ids(self, stems: pa.Array) -> pa.Array:
        ids = _encode_to_ids(self._stem_tokenizer, _join_words(stems, " "))
        return _split_ids(ids, np.flatnonzero(np.isin(ids, self._last_ids)) + 1)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        ids = _encode_to_ids(
            self._tokenizer, (f"{batch}\n" for batch in _join_words(words, "\n"))
        )
        is_newline = ids == self._tokenizer.token_to_id("\n")
        return _split_ids(
            ids[~is_newline], np.flatnonzero(is_newline) - np.arange(len(words))
        )


def _supports_stem_splitting(config: dict) -> bool:
    """Check that a word's leading letters encode independently of what follows and end in an end-of-word token."""
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    return (
        all(
            config.get(step) == expected for step, expected in _LETTER_RUN_STEPS.items()
        )
        and all(
            re.match(_NON_LETTER_PATTERN, token["content"]) and not token["single_word"]
            for token in added_tokens
        )
        and all(
            byte + model["end_of_word_suffix"] in model["vocab"]
            for byte in ByteLevel.alphabet()
        )
        and not model.get("ignore_merges")
    )


def _join_words(words: pa.Array, separator: str) -> list[str]:
    batches = pa.ListArray.from_arrays(
        [*range(0, len(words), _WORDS_PER_CALL), len(words)], words
    )
    return pc.binary_join(batches, pa.scalar(separator, words.type)).to_pylist()


def _encode_to_ids(tokenizer: Tokenizer, texts: Iterable[str]) -> np.ndarray:
    ids = array("I")
    for text in texts:
        ids.fromlist(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
    return np.asarray(ids, TOKEN_ID_DTYPE)


def _split_ids(ids: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.append(0, end_offsets) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(end_offsets), buffers)
