"""Encode text with a ``tokenizers`` vocabulary file, caching the token ids of each distinct word.

A tokenizer spends most of its time on repeated words. When the vocabulary's rules guarantee that
tokens never cross word boundaries, texts are split into words and only cache misses are sent to
the tokenizer. The resulting ids are identical to those from encoding the whole text.
"""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from larder.llm.arrays import to_binary_array, to_byte_buffer
from larder.llm.tasks import Batches, split_batches_by_size

# Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.uint32())
_EMPTY_WORD_CACHE = pa.schema(
    {"word": pa.large_binary(), "ids": _ID_LIST_TYPE}
).empty_table()
_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 2048
_SLICE_BYTES = 4 << 20

# Normalisers and pre-tokenizers under which each word is tokenized independently of its context.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPLIT = {"type": "Split", "behavior": "Removed", "invert": True}
_WORDWISE_PRE_TOKENIZERS = (
    [{**_BYTE_LEVEL, "use_regex": True}],
    [
        {**_SPLIT, "pattern": {"Regex": _WORD_PATTERN}},
        {**_BYTE_LEVEL, "use_regex": False},
    ],
)
_WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class EncodedBatch(NamedTuple):
    """A batch of document ids, their concatenated token ids and each document's offset."""

    doc_ids: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )


def encode_texts(
    batches: Batches, vocabulary: Broadcast, eos_id: int
) -> Iterator[EncodedBatch]:
    """Encode the ``text`` column without special tokens, appending ``eos_id`` to each document."""
    for batch in split_batches_by_size(batches, max_bytes=_SLICE_BYTES):
        ids, offsets = _get_worker_encoder(vocabulary.value).encode(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
            TOKEN_DTYPE, copy=False
        )
        yield EncodedBatch(
            batch["doc_id"].to_numpy().copy(),
            ids_with_eos,
            offsets + np.arange(len(offsets)),
        )


def _is_wordwise(config: dict[str, Any]) -> bool:
    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            config[component].get(steps_key, [config[component]])
            if config.get(component)
            else []
        )

    def is_split_safe(token: dict) -> bool:
        has_no_delimiters = all(
            ord(char) > 0x20 and char not in ".," for char in token["content"]
        )
        return has_no_delimiters and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    return (
        get_steps("pre_tokenizer", "pretokenizers") in _WORDWISE_PRE_TOKENIZERS
        and all(
            step in _WORDWISE_NORMALISERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_split_safe, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark spaces and newlines after a visible character, and "." and "," after an ASCII letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible = (data > 0x20) & (data < 0x7F)
    # These UTF-8 lead bytes only start two- and three-byte characters that are not whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_visible[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xED)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    return is_boundary


class CachingEncoder:
    """A tokenizer with a bounded cache of encoded words."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._known = _EMPTY_WORD_CACHE

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and each text's offset."""
        if not self._wordwise:
            ids = self._from_library(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = to_byte_buffer(texts)
        is_boundary = _mark_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._of_distinct(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _of_distinct(self, words: pa.Array) -> pa.ListArray:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known = _EMPTY_WORD_CACHE
        matches = pc.index_in(self._known["word"], value_set=words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._from_library(new_words)
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(matches.is_valid()).chunks, new_ids]
        )
        if len(miss_indices):
            new_entries = pa.table(
                [new_words, new_ids], schema=_EMPTY_WORD_CACHE.schema
            )
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _from_library(self, texts: pa.Array) -> pa.ListArray:
        encoded_chunks = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            chunk = texts[start : start + _WORDS_PER_CALL].cast(pa.large_string())
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(encoded_chunks)


@lru_cache(maxsize=1)
def _get_worker_encoder(tokenizer_json: str) -> CachingEncoder:
    """Return this worker's encoder, which is reused across tasks.

    Tokenizer parallelism is off by default because each task is allocated a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(tokenizer_json)
