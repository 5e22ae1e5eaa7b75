"""Uniform shuffle into equal-sized shards using a hypergeometric communication matrix (Gustedt, 2003).

Hash partitioning gives only approximately equal shard sizes, and a global sort has to sample its input first. This
module instead samples up front how many rows each partition sends to each shard, using the distribution those counts
have under a uniform permutation. Each partition permutes its rows and assigns them to shards by those counts, the
rows are exchanged once, and each shard permutes the rows it receives. All steps, including sampling, use built-in
Spark SQL.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.filesystem import read_parquet
from closebook.operators.skew import get_shuffle_partitions
from closebook.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROWS_PER_PARTITION = 1 << 33
# Beyond _DEVIATIONS standard deviations plus _STEPS from the mean, the tail probability is below double precision.
_DEVIATIONS, _STEPS = 9, 25
# Broadcast threshold for the communication matrix: enough for a million partitions with 16 shards.
_MAX_BROADCAST_BYTES = 192 << 20
_ROW_OVERHEAD = 56


def shuffle_into_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` in it, uniformly at random.

    Shard sizes differ by at most one row, with the larger shards first. Each input row is nested in a ``document``
    struct to avoid column name collisions. Values are never inspected: null, empty and very long texts get no
    special handling, and duplicate rows are assigned independently. Empty input produces empty output. If there
    are fewer rows than shards, the last shards are empty.

    The result is deterministic for a given ``seed`` and partitioning of ``docs``. The first permutation is
    materialized before counting, so task retries can't invalidate the counts. The matrix is broadcast if it is
    small enough; otherwise the join needs one more shuffle and produces the same result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    permuted = materialize(_permute_within_partitions(docs, seed))
    partition_sizes = materialize(
        permuted.groupBy("part").agg(F.count("*").alias("rows"))
    )
    num_partitions = partition_sizes.count()
    assigned = _assign_shards(
        permuted,
        sample_communication_matrix(partition_sizes, num_shards, seed).join(
            partition_sizes, "part", "semi"
        ),
        num_partitions,
        num_shards,
    )
    num_tasks = max(num_partitions, get_shuffle_partitions(docs.sparkSession))
    return _permute_shards(assigned, math.ceil(4 * num_tasks / num_shards), seed)


def write_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    seed: int = 0,
    compression: str = "zstd",
) -> DataFrame:
    """Write ``shuffle_into_shards`` output to a new folder as Parquet partitioned by ``shard``, and read it back."""
    sharded = shuffle_into_shards(docs, num_shards, seed)
    sharded.write.parquet(folder, partitionBy="shard", compression=compression)
    return read_parquet(docs.sparkSession, sharded.schema, [folder]).select(
        *sharded.columns
    )


def sample_communication_matrix(
    partition_sizes: DataFrame, num_shards: int, seed: int = 0
) -> DataFrame:
    """Sample the row ``counts`` that each partition (``part``, of size ``rows``) sends to each shard.

    Starting from the target shard sizes, a multivariate hypergeometric sample splits the counts between the two
    halves of the partitions, recursively down to single partitions. Samples at the same level are independent and
    run in parallel.
    """
    total_rows, max_partition_id = partition_sizes.agg(
        F.sum("rows"), F.max("part")
    ).first()
    base_size, remainder = divmod(total_rows or 0, num_shards)
    nodes = partition_sizes.sparkSession.range(1, numPartitions=1).selectExpr(
        "int(id) AS part",
        f"transform(sequence(1, {num_shards}), shard -> {base_size}L + int(shard <= {remainder})) AS counts",
    )
    for level in reversed(range((max_partition_id or 0).bit_length())):
        lower_halves = partition_sizes.filter(f"bit_get(part, {level}) = 0").groupBy(
            F.shiftright("part", level + 1).alias("part")
        )
        nodes = nodes.repartition("part").join(
            lower_halves.agg(F.sum("rows").alias("rows")), "part", "left"
        )
        sampled_counts = _sample_multivariate_hypergeometric(
            F.col("counts"),
            F.coalesce("rows", F.lit(0)),
            _seeded_hash(seed, f"level {level}", "part"),
        )
        nodes = nodes.withColumn("drawn", sampled_counts).selectExpr(
            "stack(2, 2 * part, drawn, 2 * part + 1, zip_with(counts, drawn, (all, own) -> all - own))"
            " AS (part, counts)"
        )
    return nodes


def _seeded_hash(seed: int, salt: str, *values: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), *values)


def _sample_multivariate_hypergeometric(
    counts: Column, num_draws: Column, key: Column
) -> Column:
    """Sample per-category counts for ``num_draws`` draws without replacement from categories of sizes ``counts``."""

    def make_state(
        remaining_items: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return F.struct(
            remaining_items.alias("left"),
            remaining_draws.alias("wanted"),
            samples.alias("drawn"),
        )

    def sample_category(state: Column, count: Column) -> Column:
        def update_state(sample: Column) -> Column:
            return make_state(
                state.left - count,
                state.wanted - sample,
                F.array_append(state.drawn, sample),
            )

        sample = _sample_hypergeometric(
            state.left, count, state.wanted, F.xxhash64(key, F.size(state.drawn))
        )
        return F.transform(F.array(sample), update_state)[0]

    total = F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)
    return F.aggregate(
        counts,
        make_state(total, num_draws, F.array().cast("array<long>")),
        sample_category,
        lambda state: state.drawn,
    )


def _sample_hypergeometric(
    total: Column, successes: Column, num_draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``num_draws`` draws without replacement from ``total`` items.

    Each count's probability is derived from the previous one by a ratio. With the Gumbel-max trick, the argmax of
    log-probability plus Gumbel noise has the target distribution, so no factorials or normalization are needed.
    """
    success_rate = successes / F.greatest(total, F.lit(1))
    max_deviation = (
        _DEVIATIONS * F.sqrt(num_draws * success_rate * (1 - success_rate)) + _STEPS
    )
    lower_bound = F.greatest(
        F.lit(0),
        num_draws + successes - total,
        F.floor(num_draws * success_rate - max_deviation),
    )
    upper_bound = F.least(
        successes, num_draws, F.ceil(num_draws * success_rate + max_deviation)
    )

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("weight"), best.alias("leader"))

    def make_candidate(score: Column, value: Column) -> Column:
        return F.struct(score.alias("score"), value.alias("value"))

    def update_state(state: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, k), 12) + 0.5) / 2**52
        ratio = (
            (successes - k)
            / (k + 1)
            * (num_draws - k)
            / (total - successes - num_draws + k + 1)
        )
        best = F.greatest(
            state.leader, make_candidate(state.weight - F.log(-F.log(uniform)), k)
        )
        return make_state(state.weight + F.log(ratio), best)

    initial_state = make_state(
        F.lit(0.0), make_candidate(F.lit(-math.inf), lower_bound)
    )
    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        initial_state,
        update_state,
        lambda state: state.leader.value,
    )


def _permute_within_partitions(docs: DataFrame, seed: int) -> DataFrame:
    sort_key = _seeded_hash(seed, "part", F.monotonically_increasing_id())
    keyed = docs.select(F.struct("*").alias("document"), sort_key.alias("key"))
    row_index_expr = f"monotonically_increasing_id() % {_ROWS_PER_PARTITION} AS place"
    return keyed.sortWithinPartitions("key").selectExpr(
        "document", "spark_partition_id() AS part", row_index_expr
    )


def _assign_shards(
    permuted: DataFrame, matrix: DataFrame, parts: int, num_shards: int
) -> DataFrame:
    """Assign consecutive row ranges of each partition to shards 0, 1, ... by binary search on the start offsets."""
    starts_expr = "aggregate(counts, array(0L), (sums, count) -> array_append(sums, element_at(sums, -1) + count))"
    shard_offsets = materialize(matrix.selectExpr("part", f"{starts_expr} AS starts"))
    can_broadcast = (
        parts * (_ROW_OVERHEAD + 8 * (num_shards + 1)) <= _MAX_BROADCAST_BYTES
    )
    assigned = permuted.join(
        shard_offsets.hint("broadcast" if can_broadcast else "shuffle_hash"), "part"
    ).withColumn("shard", F.lit(0))
    for bit in reversed(range((num_shards - 1).bit_length())):
        assigned = assigned.withColumn(
            "shard",
            F.expr(
                f"shard + if(get(starts, shard + {1 << bit}) <= place, {1 << bit}, 0)"
            ),
        )
    return assigned.drop("starts")


def _permute_shards(
    assigned: DataFrame, buckets_per_shard: int, seed: int
) -> DataFrame:
    """Sort each shard by a new random key, bucketed by key range so that no task has to sort a whole shard."""
    sort_key = F.shiftrightunsigned(_seeded_hash(seed, "shard", "part", "place"), 1)
    keyed = assigned.withColumn("key", sort_key).withColumn(
        "piece", F.floor(F.col("key") / 2.0**63 * buckets_per_shard)
    )
    preceding_rows = F.sum(F.count("*")).over(
        Window.partitionBy("shard").orderBy("piece")
    ) - F.count("*")
    bucket_offsets = materialize(
        keyed.groupBy("shard", "piece").agg(preceding_rows.alias("before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("shard", "piece").orderBy("key", "part", "place")
    )
    ranked = keyed.withColumn("turn", rank_in_bucket).join(
        bucket_offsets, ["shard", "piece"]
    )
    return ranked.selectExpr("document", "shard", "before + turn - 1 AS slot")
