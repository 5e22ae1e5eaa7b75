"""Prefilter selective joins to avoid shuffling rows that cannot match.

Spark decides whether to broadcast a table from its file size, scaled down to the selected columns. Ids and dates
compress so well that millions of them are estimated at a few megabytes, and building the broadcast then runs out of
memory. This module decides by row count instead. For larger tables, only a Bloom filter of bounded size is broadcast.
It passes every matching row plus a few false positives, which an exact join then resolves.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.session import get_size_setting_bytes

# Estimated size of a row with a few keys and amounts in a broadcast hash table.
_BYTES_PER_ROW = 200
# Each key sets one bit in each word of its block, giving a false positive rate of about 0.1%. The filter is capped
# at about 30 MB, or 11 million keys; beyond that, only the false positive rate grows.
_WORDS = 8
_KEYS_PER_BLOCK = 32
_MAX_BLOCKS = 350_000
_KEYS_PER_FALSE_POSITIVE = 8


class PrefilterResult(NamedTuple):
    """Candidate rows that may match, rows that cannot match, and the table with a hint for joining the candidates."""

    candidates: DataFrame
    others: DataFrame
    table: DataFrame


def sift(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    size: int | None = None,
    limit: int | None = None,
) -> PrefilterResult:
    """Prefilter ``rows`` for a regular or null-safe join on ``key``.

    ``table`` is read repeatedly, so it should be materialized. If its row count, ``size``, is within ``limit`` (by
    default, the number of rows that fit the broadcast threshold), it is broadcast and all rows are candidates.
    """
    size = table.count() if size is None else size
    if size <= (_max_broadcast_rows(table) if limit is None else limit):
        return PrefilterResult(rows, rows.filter("false"), F.broadcast(table))
    return PrefilterResult(
        *_split_by_key_filter(rows, table, key, size), table.hint("merge")
    )


def sift_out(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    size: int | None = None,
    limit: int | None = None,
) -> PrefilterResult:
    """Prefilter like ``sift``, but for an anti join: rows that are certain to match are dropped up front.

    A key-only join finds the Bloom filter's false positives, and a second filter is built from those keys.
    """
    size = table.count() if size is None else size
    candidates, unmatched, table = sift(rows, table, key, size, limit)
    if candidates is not rows:
        false_positives = candidates.select(*key).join(table, list(key), "anti")
        candidates, _ = _split_by_key_filter(
            candidates, false_positives, key, size // _KEYS_PER_FALSE_POSITIVE
        )
    return PrefilterResult(candidates, unmatched, table)


def sparse_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an exact ``inner``, ``left``, ``semi`` or ``anti`` join that shuffles almost no unmatched rows."""
    candidates, unmatched, table = (sift_out if how == "anti" else sift)(
        rows, table, key
    )
    joined = candidates.join(table, list(key), how)
    keep_unmatched = {"inner": False, "semi": False, "left": True, "anti": True}[how]
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keep_unmatched
        else joined
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to ``keys`` without shuffling them. False positive keys may also pass, with all their rows."""
    key_count = keys.count()
    if key_count <= _max_broadcast_rows(keys):
        return rows.join(F.broadcast(keys), keys.columns, "semi").select(*rows.columns)
    return _split_by_key_filter(rows, keys, keys.columns, key_count)[0]


def _max_broadcast_rows(table: DataFrame) -> int:
    return (
        max(
            0,
            get_size_setting_bytes(
                table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
            ),
        )
        // _BYTES_PER_ROW
    )


def _split_by_key_filter(
    rows: DataFrame, table: DataFrame, key: Sequence[str], size: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that pass a Bloom filter of the table's keys and those that don't."""
    num_blocks = min(size // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    column_types = dict(rows.dtypes)

    def build_bitmask_sql(hash_sql: str, word_index: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64({hash_sql}), {6 * word_index}) & 63))"

    # Cast to the key types of rows, because equal numbers of different types hash differently.
    build_hash = f"xxhash64({', '.join(f'try_cast(`{name}` AS {column_types[name]})' for name in key)})"
    hashes = table.selectExpr(
        f"{build_hash} AS _hash", f"pmod({build_hash}, {num_blocks}) AS _block"
    )
    word_aggs = (
        F.expr(f"bit_or({build_bitmask_sql('_hash', word_index)}) AS _word{word_index}")
        for word_index in range(_WORDS)
    )
    # Repartition first: with partial aggregation, each task would shuffle a full-size filter of its own.
    bloom_filter = F.broadcast(
        hashes.repartition("_block").groupBy("_block").agg(*word_aggs)
    )

    probe_hash = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    all_bits_set = " AND ".join(
        f"(_word{word_index} & {build_bitmask_sql(probe_hash, word_index)}) != 0"
        for word_index in range(_WORDS)
    )
    might_contain = F.expr(
        f"_block = pmod({probe_hash}, {num_blocks}) AND {all_bits_set}"
    )
    return rows.join(bloom_filter, might_contain, "semi"), rows.join(
        bloom_filter, might_contain, "anti"
    )
