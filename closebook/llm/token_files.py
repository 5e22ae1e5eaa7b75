"""Read and write token ids as range-coded binary files, sorted by ascending ``doc_id``.

A folder contains one ``.tok`` file per ``doc_id`` range and a ``_manifest.json`` with each file's token count. A
file is a sequence of blocks of whole documents. Each block resets the coding model and has its own checksums, so
blocks decode independently. A delimiter after each block lets Spark split large files across tasks. Block layout:

    header     big-endian: "TOK1", part number (4 bytes), token offset within the part (8), token count (8),
               document count (4), vocabulary size (4), CRC-32 of the token ids as little-endian 32-bit integers (4)
    documents  little-endian, per document: doc_id (8), token count (4), doc_id validity flag (1)
    payload    see ``range_coder.encode``
    checksum   CRC-32 of all the above, big-endian
"""

import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.filesystem import Location, escape_glob
from closebook.llm import range_coder
from closebook.llm.ragged import (
    lengths_to_offsets,
    slice_by_size,
    text_chunks,
    to_lists,
)
from closebook.llm.raw_files import write_raw_files
from closebook.llm.tokenizing import CHUNK_BYTES, PieceEncoder, broadcast_encoder

_MAGIC = b"TOK1"
_HEADER_FORMAT = ">4sIQQIII"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<u4"), ("has_id", "?")])
_BLOCK_DELIMITER = "<end-of-token-block>"
_MANIFEST = "_manifest.json"


class TokenBlock(NamedTuple):
    """Consecutive documents and their token ids, starting at token ``offset`` in file number ``part``."""

    part: int
    offset: int
    documents: np.ndarray
    ids: np.ndarray

    def pack(self, vocab_size: int) -> bytes:
        sizes = len(self.ids), len(self.documents), vocab_size
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self.part, self.offset, *sizes, _crc32(self.ids)
        )
        body = (
            header + self.documents.tobytes() + range_coder.encode(self.ids, vocab_size)
        )
        return body + zlib.crc32(body).to_bytes(4)


def unpack_block(packed: bytes) -> TokenBlock:
    """Decode a block. Raises ValueError if its bytes, or the ids that they give, fail their checksum."""
    body = memoryview(packed)[:-4]
    if not packed.startswith(_MAGIC) or zlib.crc32(body).to_bytes(4) != packed[-4:]:
        raise ValueError("A token block is damaged: its bytes fail their checksum.")
    _, part, offset, token_count, document_count, vocab_size, checksum = (
        struct.unpack_from(_HEADER_FORMAT, body)
    )
    body = body[struct.calcsize(_HEADER_FORMAT) :]
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, document_count)
    ids = range_coder.decode(bytes(body[documents.nbytes :]), token_count, vocab_size)
    if _crc32(ids) != checksum:
        raise ValueError(
            f"The block at id {offset} of part {part} is damaged: its ids fail their checksum."
        )
    return TokenBlock(part, offset, documents, ids)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 22,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the tokens to a new folder sorted by ``doc_id``.

    A block holds up to ``block_ids`` tokens, or a single longer document. Null or empty text is encoded as just
    ``end_id``. Rows with the same ``doc_id`` are all written, sorted by text, and null ids sort first. Other columns
    are ignored, and empty input produces a folder with no blocks.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        vocab_size = max(get_encoder().tokenizer.get_vocab_size(), end_id + 1)
        offset = 0
        for documents, ids in _rebatch_into_blocks(
            _tokenize_batches(batches, get_encoder(), end_id), block_ids
        ):
            block = TokenBlock(TaskContext.get().partitionId(), offset, documents, ids)
            yield 0, block.pack(vocab_size) + _BLOCK_DELIMITER.encode()
            offset += len(ids)

    input_docs = docs.select(F.col("doc_id").cast("long"), "text")
    sorted_docs = input_docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_raw_files(sorted_docs, folder, ".tok", pack_partition)
    manifest = {
        "end_id": end_id,
        "parts": _count_tokens_per_part(_read_blocks(docs.sparkSession, folder)),
    }
    (Location(docs.sparkSession, folder) / _MANIFEST).create_text(json.dumps(manifest))


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a folder into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.

    ``start`` is the document's global token offset. Raises ValueError if files or blocks are missing.
    """
    blocks = _read_blocks(spark, folder)
    part_sizes = json.loads((Location(spark, folder) / _MANIFEST).read_text())["parts"]
    if _count_tokens_per_part(blocks) != part_sizes:
        raise ValueError(f"The token files in {folder} don't match their manifest.")
    part_starts = dict(
        zip(
            (part for part, _ in part_sizes),
            accumulate((size for _, size in part_sizes), initial=0),
        )
    )

    def unpack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in (packed for batch in batches for packed in batch["block"]):
            block = unpack_block(packed.as_py())
            lengths = block.documents["length"].astype(np.int64)
            offsets = lengths_to_offsets(lengths)
            columns = {
                "doc_id": pa.array(
                    block.documents["doc_id"].copy(), mask=~block.documents["has_id"]
                ),
                "start": part_starts[block.part] + block.offset + offsets[:-1],
                "n_tokens": lengths,
                "ids_crc32": list(map(_crc32, np.split(block.ids, offsets[1:-1]))),
            }
            yield pa.record_batch(
                columns | {"ids": to_lists(block.ids, lengths)} if with_ids else columns
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return blocks.mapInArrow(
        unpack_partition, f"{schema}, ids array<int>" if with_ids else schema
    )


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: PieceEncoder, end_id: int
) -> Iterator[tuple]:
    for chunk in text_chunks(batches, CHUNK_BYTES):
        ids, lengths = encoder.encode(chunk["text"])
        documents = np.empty(len(chunk), _DOCUMENT_DTYPE)
        documents["doc_id"] = chunk["doc_id"].fill_null(0).to_numpy()
        documents["has_id"] = chunk["doc_id"].is_valid().to_numpy(False)
        documents["length"] = lengths + 1
        yield documents, np.insert(ids, np.cumsum(lengths), end_id)


def _rebatch_into_blocks(chunks: Iterable[tuple], block_ids: int) -> Iterator[tuple]:
    """Regroup chunks of documents and token ids into full blocks, followed by a final block with the remainder."""
    documents = np.empty(0, _DOCUMENT_DTYPE)
    ids = np.empty(0, np.int32)
    for chunk_documents, chunk_ids in chunks:
        documents = np.concatenate([documents, chunk_documents])
        ids = np.concatenate([ids, chunk_ids])
        *full_slices, remainder = slice_by_size(documents["length"], block_ids)
        offsets = lengths_to_offsets(documents["length"])
        for block_slice in full_slices:
            yield documents[block_slice], ids[
                offsets[block_slice.start] : offsets[block_slice.stop]
            ]
        documents = documents[remainder]
        ids = ids[offsets[remainder.start] :]
    if len(documents):
        yield documents, ids


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.text(
        escape_glob(folder), lineSep=_BLOCK_DELIMITER, pathGlobFilter="*.tok"
    )
    return lines.select(F.col("value").cast("binary").alias("block"))


def _count_tokens_per_part(blocks: DataFrame) -> list[list[int]]:
    """Return each file's part number and token count, using only the block headers."""

    def parse_header_field(offset: int, size: int) -> Column:
        return F.conv(F.hex(F.substring("block", offset + 1, size)), 16, 10).try_cast(
            "long"
        )

    part_sizes = (
        blocks.select(
            parse_header_field(4, 4).alias("part"),
            parse_header_field(16, 8).alias("ids"),
        )
        .dropna()
        .groupBy("part")
        .sum("ids")
    )
    return sorted(map(list, part_sizes.collect()))
