"""Pack tokenized documents into training sequences with the Harmonic bin-packing algorithm (Lee and Lee, 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` is in size class ``k``, and a sequence of
that class holds exactly ``k`` pieces. Placement therefore depends only on a piece's length. Each task keeps one open
sequence per class and runs independently of the others, so tokens are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgercast.llm.arrays import coalesce_batches
from ledgercast.llm.frames import map_text_batches, estimate_size_bytes
from ledgercast.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder

# Each task leaves one partially filled sequence, so small inputs are coalesced into few tasks.
_MIN_TASK_BYTES = 1 << 19
# Larger batches encode more efficiently because a smaller fraction of their words is new.
_ENCODE_BATCH_BYTES = 32 << 20
_SEQUENCES_PER_BATCH = 256
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"), pa.int64()
    )
    | {"ids": pa.binary()}
)


class Piece(NamedTuple):
    """A contiguous slice of token ids, at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def part(self, start: int, length: int) -> "Piece":
        ids = self.ids[
            start * TOKEN_ID_DTYPE.itemsize : (start + length) * TOKEN_ID_DTYPE.itemsize
        ]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass(frozen=True)
class HarmonicPacking:
    """Packs sequences of ``capacity`` tokens using ``n_classes`` size classes; shorter pieces are concatenated.

    A piece that would leave more than ``slack`` tokens of its slot empty is split to fill a slot of the next
    class exactly. More slack means fewer splits and more padding.
    """

    capacity: int = 4096
    n_classes: int = 24
    slack: int = 16

    def cut(self, document: Piece) -> Iterator[Piece]:
        offset = 0
        while remaining := document.length - offset:
            size_class = self.capacity // remaining
            fits_unsplit = size_class > self.n_classes or (
                size_class and self.capacity // size_class - remaining <= self.slack
            )
            length = remaining if fits_unsplit else self.capacity // (size_class + 1)
            yield document.part(offset, length)
            offset += length

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield sequences as they fill up. Any still open at the end are concatenated with the short pieces."""
        open_sequences = defaultdict(list)
        concat_packer = _ConcatPacker(self.capacity)
        for piece in chain.from_iterable(map(self.cut, documents)):
            size_class = self.capacity // piece.length
            if size_class > self.n_classes:
                yield from concat_packer.add(piece)
                continue
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield open_sequences.pop(size_class)
        for piece in chain.from_iterable(open_sequences.values()):
            yield from concat_packer.add(piece)
        if concat_packer.pieces:
            yield concat_packer.pieces


class _ConcatPacker:
    """Concatenates pieces into one open sequence, splitting any piece that overflows it."""

    def __init__(self, capacity: int):
        self._capacity = self._room = capacity
        self.pieces: list[Piece] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        if piece.length >= self._room:
            yield [*self.pieces, piece.part(0, self._room)]
            piece, self.pieces, self._room = (
                piece.part(self._room, piece.length),
                [],
                self._capacity,
            )
        if piece.length:
            self.pieces.append(piece)
            self._room -= piece.length


STANDARD_PACKING = HarmonicPacking()


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    packing: HarmonicPacking = STANDARD_PACKING,
) -> DataFrame:
    """Tokenize each document with the ``tokenizer`` definition, append ``eos_id``, and pack all ids into sequences.

    Returns one row per piece with ``doc_id``, ``start`` (in its document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in its sequence) and ``ids`` as little-endian uint32 values. Sequence ids are unique
    but not consecutive. All rows are packed, including duplicates and null ids; an empty text yields just ``eos_id``.
    """
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = TextEncoder(tokenizer)
        for batch in coalesce_batches(batches, _ENCODE_BATCH_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield Piece(
                    doc_id, 0, len(ids) // TOKEN_ID_DTYPE.itemsize + 1, ids + eos_bytes
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = enumerate(
            packing.pack(tokenize_documents(batches)),
            TaskContext.get().partitionId() << 32,
        )
        return map(_to_piece_batch, batched(sequences, _SEQUENCES_PER_BATCH))

    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    n_tasks = min(estimate_size_bytes(docs) // _MIN_TASK_BYTES + 1, 1 << 30)
    # Sort within partitions so that a retried task produces identical sequences.
    return map_text_batches(
        texts_df.coalesce(n_tasks).sortWithinPartitions("doc_id", "text"),
        pack_partition,
        from_arrow_schema(_PIECE_SCHEMA),
    )


def build_padded_sequences(
    pieces_df: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return ``n_tokens`` and ``ids`` for each ``sequence_id``, right-padded to ``capacity`` with ``pad_id``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
    )
    return pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded_ids.alias("ids")
    )


def _to_piece_batch(sequences: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                    piece.ids,
                )
            )
            offset += piece.length
    return pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)
