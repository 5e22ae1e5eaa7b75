"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree. A leaf covers consecutive whole pre-tokens, and every node stores the character
and token counts of its subtree. An edit uses the character sums to find the leaves that overlap its span or contain
the character on either side, since only those two neighbours can affect a boundary. Only these leaves are re-encoded,
and their ancestors' sums are updated. The trees are plain array columns, stored with the texts between edits.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from closebook.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    ranges,
    sums,
    text_chunks,
    to_lists,
)
from closebook.llm.tokenizing import CHUNK_BYTES, broadcast_encoder, split_pieces

_PIECES_PER_LEAF = 16
_BATCH_CHARACTERS = 1 << 20
_PIECE_END = regex.compile(r"\S(?=[\t-\r ])")
_TREE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "char_sums": pa.list_(pa.int32()),
        "token_sums": pa.list_(pa.int32()),
    }
)
_EDITED_TREE_SCHEMA = pa.schema(
    [
        *_TREE_SCHEMA,
        *(
            (name, pa.int64())
            for name in ("tokens_before", "n_edits", "reencoded_chars")
        ),
    ]
)


def _build_segment_tree(leaves: np.ndarray) -> np.ndarray:
    """Build a tree for each of two rows of leaves, padded to a power of two. Node i sums nodes 2i and 2i + 1."""
    width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
    nodes = np.zeros((2, 2 * width), np.int32)
    nodes[:, width : width + leaves.shape[1]] = leaves
    while width > 1:
        nodes[:, width // 2 : width] = (
            nodes[:, width : 2 * width : 2] + nodes[:, width + 1 : 2 * width : 2]
        )
        width //= 2
    return nodes


class TokenTree:
    """A text and its segment tree of character and token counts."""

    def __init__(self, text: str, char_sums: list[int], token_sums: list[int]):
        self.text = text
        self.char_sums = char_sums
        self.token_sums = token_sums
        self.tokens_before = self.n_tokens
        self.n_edits = 0
        self.reencoded_chars = 0

    @property
    def n_tokens(self) -> int:
        return self.token_sums[1]

    def edit(
        self, start: int, length: int, replacement: str, tokenizer: Tokenizer
    ) -> None:
        """Replace ``length`` characters at ``start``, clamping the span to the text bounds."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        first_leaf, region_start = self._leaf_at(start - 1)
        last_leaf, last_leaf_start = self._leaf_at(end)
        region = (
            self.text[region_start:start]
            + replacement
            + self.text[end : last_leaf_start + self.char_sums[last_leaf]]
        )
        self.text = self.text[:start] + replacement + self.text[end:]
        self.n_edits += 1
        self.reencoded_chars += len(region)

        # Leaves may grow to twice their initial size before the tree has to be rebuilt with more leaves.
        num_slots = last_leaf + 1 - first_leaf
        piece_ends = [match.end() for match in _PIECE_END.finditer(region)]
        pieces_per_leaf = min(len(piece_ends) // num_slots + 1, 2 * _PIECES_PER_LEAF)
        boundaries = [
            0,
            *piece_ends[pieces_per_leaf - 1 :: pieces_per_leaf],
            len(region),
        ]
        leaves = [
            (stop - begin, len(tokenizer.encode(region[begin:stop])))
            for begin, stop in zip(boundaries, boundaries[1:])
        ]
        self._replace_leaves(
            first_leaf, last_leaf, leaves + [(0, 0)] * (num_slots - len(leaves))
        )

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``, clamped to the text bounds."""
        position = min(max(position, 0), len(self.text) - 1)
        node, start = 1, 0
        while 2 * node < len(self.char_sums):
            node *= 2
            if position >= start + self.char_sums[node]:
                start += self.char_sums[node]
                node += 1
        return node, start

    def _replace_leaves(
        self, first: int, last: int, leaves: list[tuple[int, int]]
    ) -> None:
        width = len(self.char_sums) // 2
        self.char_sums[first : last + 1], self.token_sums[first : last + 1] = zip(
            *leaves
        )
        if len(self.char_sums) > 2 * width:
            all_leaves = np.array([self.char_sums[width:], self.token_sums[width:]])
            self.char_sums, self.token_sums = _build_segment_tree(
                all_leaves[:, all_leaves[0] > 0]
            ).tolist()
            return
        while first > 1:
            first, last = first // 2, last // 2
            for nodes in (self.char_sums, self.token_sums):
                nodes[first : last + 1] = [
                    nodes[2 * node] + nodes[2 * node + 1]
                    for node in range(first, last + 1)
                ]


def build_token_trees(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and the tree (``char_sums``, ``token_sums``) for each input row.

    Tokens are counted without truncation or special tokens. Null text becomes an empty string with no tokens.
    Null and duplicate ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def build_partition_trees(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, CHUNK_BYTES):
            pieces = split_pieces(chunk["text"])
            leaf_counts = -(-pieces.counts // _PIECES_PER_LEAF)
            remaining_pieces = np.repeat(
                pieces.counts, leaf_counts
            ) - _PIECES_PER_LEAF * ranges(0, leaf_counts)
            char_and_token_counts = pc.utf8_length(
                pieces.strings
            ).to_numpy(), get_encoder().count(pieces.strings)
            leaves = np.array(
                [
                    sums(counts, np.minimum(remaining_pieces, _PIECES_PER_LEAF))
                    for counts in char_and_token_counts
                ]
            )
            trees = list(
                map(
                    _build_segment_tree,
                    np.split(leaves, lengths_to_offsets(leaf_counts)[1:-1], axis=1),
                )
            )
            tree_columns = [
                to_lists(row, [tree.shape[1] for tree in trees])
                for row in np.concatenate(trees, axis=1)
            ]
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    chunk["text"],
                    sums(leaves[1], leaf_counts),
                    *tree_columns,
                ],
                _TREE_SCHEMA,
            )

    input_docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return input_docs.mapInArrow(build_partition_trees, from_arrow_schema(_TREE_SCHEMA))


def apply_edits(trees: DataFrame, edits: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply ``edits`` to ``trees``, adding the columns ``tokens_before``, ``n_edits`` and ``reencoded_chars``.

    An edit has ``doc_id``, ``sequence``, ``start``, ``length`` and ``replacement``. A document's edits are applied
    in sequence order, using zero-based code point offsets into the result of the preceding edits. Edits are
    streamed, so there is no limit per document. The result can be stored and edited again.

    Sequence ties are broken by start, length and replacement, nulls first, and duplicate edits are each applied.
    Spans are clamped to the text bounds; a null length is treated as 0 and a null replacement as empty. Edits with
    a null start or no matching document are skipped. Edits apply to every row with a matching id, and rows with a
    null id are left unchanged. Other columns are ignored, and either input may be empty.
    """
    get_encoder = broadcast_encoder(trees.sparkSession, tokenizer_path)

    def apply_partition_edits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = get_encoder().tokenizer
        buffered_rows = []
        buffered_size = 0
        for doc_id, tree in _iter_edited_trees(_iter_rows(batches), tokenizer):
            buffered_rows.append(
                {"doc_id": doc_id, "n_tokens": tree.n_tokens, **vars(tree)}
            )
            buffered_size += len(tree.text) + len(tree.char_sums)
            if buffered_size > _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(buffered_rows, _EDITED_TREE_SCHEMA)
                buffered_rows, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, _EDITED_TREE_SCHEMA)

    valid_edits = edits.dropna(subset=["doc_id", "start"]).withColumn(
        "is_edit", F.lit(True)
    )
    valid_edits = valid_edits.selectExpr(
        "bigint(doc_id)",
        "sequence",
        "bigint(start)",
        "bigint(length)",
        "string(replacement) AS text",
        "is_edit",
    )
    tree_rows = trees.selectExpr(
        "doc_id", "text", "char_sums", "token_sums", "false AS is_edit"
    )
    combined = tree_rows.unionByName(valid_edits, allowMissingColumns=True).repartition(
        "doc_id"
    )
    sorted_rows = combined.sortWithinPartitions(
        "doc_id", "is_edit", "sequence", "start", "length", "text"
    )
    return sorted_rows.drop("sequence").mapInArrow(
        apply_partition_edits, from_arrow_schema(_EDITED_TREE_SCHEMA)
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for chunk in text_chunks(batches):
        scalar_columns = [
            chunk[name].to_pylist()
            for name in ("doc_id", "is_edit", "start", "length", "text")
        ]
        yield from zip(
            *scalar_columns,
            _iter_int_lists(chunk["char_sums"]),
            _iter_int_lists(chunk["token_sums"])
        )


def _iter_int_lists(column: pa.Array) -> Iterator[list[int]]:
    values, lengths = from_lists(column)
    return (
        row_values.tolist()
        for row_values in np.split(values, lengths_to_offsets(lengths)[1:-1])
    )


def _iter_edited_trees(
    rows: Iterable[tuple], tokenizer: Tokenizer
) -> Iterator[tuple[int | None, TokenTree]]:
    for doc_id, doc_rows in groupby(rows, itemgetter(0)):
        trees = []
        for _, is_edit, start, length, text, char_sums, token_sums in doc_rows:
            if is_edit:
                for tree in trees:
                    tree.edit(start, length or 0, text or "", tokenizer)
            elif doc_id is None:
                yield doc_id, TokenTree(text, char_sums, token_sums)
            else:
                trees.append(TokenTree(text, char_sums, token_sums))
        yield from ((doc_id, tree) for tree in trees)
