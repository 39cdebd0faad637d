"""Binary storage for a tokenized corpus, with random access to every token.

A store is a folder. The ``segments/*.dac`` files, sorted by name, hold the documents in ascending
``doc_id`` order. A segment consists of little-endian 64-bit words: a signature, the document count,
the document ids, their token offsets, and the tokens as directly addressable codes. ``manifest`` is
a Parquet table with the position of each segment's first token. It is written last and marks the
store as complete.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from larder.llm import direct_codes
from larder.llm.arrays import to_binary_array, lengths_to_offsets, run_starts
from larder.llm.corpus import select_document_texts
from larder.llm.direct_codes import WORD, DirectCodes
from larder.llm.tasks import Batches, Columns, map_batches
from larder.llm.tokenization import (
    TOKEN_DTYPE,
    EncodedBatch,
    encode_texts,
    broadcast_vocabulary,
)
from larder.operators.ordered import order_within_key, running_sum
from larder.operators.parallelism import get_shuffle_partitions
from larder.storage.files import Folder
from larder.storage.scratch import materialize, scratch_scope

SEGMENT_TOKENS = 1 << 21

_SIGNATURE = b"TOKDAC01"
_LONG = np.dtype("<i8")
_SEGMENT_SCHEMA = (
    "file string, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"
)


@dataclass(frozen=True)
class Segment:
    """A single file in a token store. A training loop can open it without Spark."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    tokens: DirectCodes

    @classmethod
    def open(cls, uri: str) -> "Segment":
        """Memory-map a local segment file, or read a remote one into memory."""
        fs, path = FileSystem.from_uri(uri)
        opener = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        with opener(path) as source:
            words = np.frombuffer(source.read_buffer(), WORD)
        if words[:1].tobytes() != _SIGNATURE:
            raise ValueError(f"{uri} is not a token segment")
        num_docs = int(words[1])
        doc_ids, offsets, encoded_tokens = np.split(
            words[2:], [num_docs, 2 * num_docs + 1]
        )
        return cls(
            doc_ids.view(_LONG), offsets.view(_LONG), DirectCodes(encoded_tokens)
        )


def _group_into_segments(
    parts: Iterable[EncodedBatch], min_tokens: int
) -> Iterator[list[EncodedBatch]]:
    pending: list[EncodedBatch] = []
    for part in parts:
        pending.append(part)
        if sum(len(part.ids) for part in pending) >= min_tokens:
            yield pending
            pending = []
    if pending:
        yield pending


def _write_segments(
    batches: Batches, uri: str, vocabulary: Broadcast, eos_id: int
) -> Columns:
    """Tokenize a partition, write its segment files and yield their metadata.

    Task retries are idempotent: they write the same bytes to the same paths via atomic renames.
    """
    fs, folder = FileSystem.from_uri(uri)
    encoded = encode_texts(batches, vocabulary, eos_id)
    for segment_index, parts in enumerate(
        _group_into_segments(encoded, SEGMENT_TOKENS)
    ):
        doc_ids = np.concatenate([part.doc_ids for part in parts])
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(part.offsets) for part in parts])
        )
        name = f"segments/{TaskContext.get().partitionId():07d}-{segment_index:06d}.dac"
        temp_path = f"{folder}/{name}.{uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(_SIGNATURE)
            stream.write(
                np.concatenate([[len(doc_ids)], doc_ids, offsets]).astype(_LONG)
            )
            stream.write(
                direct_codes.encode(np.concatenate([part.ids for part in parts]))
            )
        fs.move(temp_path, f"{folder}/{name}")
        yield {
            "file": [name],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "n_tokens": offsets[-1:],
        }


def _read_segments(batches: Batches, uri: str) -> Columns:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        segment = Segment.open(f"{uri}/{entry['file']}")
        yield {
            "doc_id": segment.doc_ids,
            "start": entry["start"] + segment.offsets[:-1],
            "n_tokens": np.diff(segment.offsets),
            "token_ids": to_binary_array(
                segment.tokens.all().astype(TOKEN_DTYPE, copy=False), segment.offsets
            ),
        }


def _look_up(batches: Batches, uri: str) -> Columns:
    for batch in batches:
        positions = batch["position"].to_numpy()
        starts = batch["start"].to_numpy()
        for first, end in pairwise([*run_starts(starts), len(batch)]):
            tokens = Segment.open(f"{uri}/{batch['file'][first].as_py()}").tokens
            requested = positions[first:end]
            yield {
                "position": requested,
                "token_id": tokens.at(requested - starts[first]),
            }


class TokenStore:
    """A token store whose folder must be accessible to both Spark and PyArrow on every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        qualified_path = self._folder.file_system.makeQualified(self._folder.handle())
        self.uri = qualified_path.toUri().toASCIIString().rstrip("/")

    def write(self, documents: DataFrame, tokenizer_file: str, eos_id: int = 0) -> None:
        """Tokenize each full text, append ``eos_id`` and write to the folder, which must be unused.

        A null or empty text is stored as just ``eos_id``, and empty input produces an empty store.
        Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
        """
        if self._folder.has("segments"):
            raise FileExistsError(f"{self._folder.path} already holds token segments")
        Folder(self._spark, f"{self._folder.path}/segments").create()
        ordered = (
            select_document_texts(documents)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        vocabulary = broadcast_vocabulary(self._spark, tokenizer_file)
        written = map_batches(
            ordered, _write_segments, _SEGMENT_SCHEMA, self.uri, vocabulary, eos_id
        )
        with scratch_scope():
            segments = order_within_key(materialize(written), [], ["first_doc_id"])
            cumulative = segments.annotate(so_far=running_sum("n_tokens")).rows
            manifest = cumulative.selectExpr(
                "* EXCEPT (so_far)", "so_far - n_tokens AS start"
            )
            manifest.write.parquet(f"{self._folder.path}/manifest")

    def manifest(self) -> DataFrame:
        """Return each segment's file, first and last document id, token count and ``start``."""
        reader = self._spark.read.schema(f"{_SEGMENT_SCHEMA}, start bigint")
        return reader.parquet(f"{self._folder.path}/manifest")

    def read(self) -> DataFrame:
        """Read each document's ``start``, ``n_tokens`` and ``token_ids`` (32-bit little-endian)."""
        num_partitions = get_shuffle_partitions(self._spark)
        segments = (
            self.manifest().select("file", "start").repartition(num_partitions, "file")
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
        return map_batches(segments, _read_segments, schema, self.uri)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each corpus ``position``, dropping out-of-range positions."""
        last_bin = f"(start + n_tokens - 1) DIV {SEGMENT_TOKENS}"
        segments = self.manifest().selectExpr(
            "*", f"explode(sequence(start DIV {SEGMENT_TOKENS}, {last_bin})) AS stretch"
        )
        requested = positions.selectExpr("bigint(position) AS position")
        located = (
            requested.selectExpr(
                "position", f"position DIV {SEGMENT_TOKENS} AS stretch"
            )
            .join(segments, "stretch")
            .where("position >= start AND position < start + n_tokens")
            .select("position", "file", "start")
            .hint("rebalance", "start")
            .sortWithinPartitions("start")
        )
        return map_batches(
            located, _look_up, "position bigint, token_id bigint", self.uri
        )
