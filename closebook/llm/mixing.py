"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source's target is first filled with full epochs. To fill the remainder, each document gets an exponentially
distributed sampling key divided by its quality weight, and documents are selected in key order while their
cumulative size fits. Only built-in Spark SQL functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.llm.words import WORD_PATTERN
from closebook.operators.numbering import number_rows
from closebook.operators.skew import lookup_join
from closebook.scratch import materialize

_LEAST_QUALITY, _MOST_QUALITY = 1e-9, 1e9


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """Return a heuristic quality weight: 1 for letters only, halved for every 10% of digits and symbols."""
    return F.pow(
        0.5,
        10
        * F.try_divide(
            F.regexp_count(text, F.lit(r"[!-@\[-`{-~]")), F.octet_length(text)
        ),
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(),
        "place",
        [F.asc_nulls_last("source")],
        after=-1,
    ).rows
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return sources.select(
        "source",
        F.get(weights, (F.col("place") % len(cycle)).cast("int")).alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of ``docs``, which must have ``doc_id`` and ``source`` columns.

    ``budget`` (default: the total size) is split across sources in proportion to their ``weight`` in ``weights``.
    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed. Each source
    ends up within half a document of its target. Results are deterministic per ``seed``, regardless of partitioning.

    Each input row is returned as a ``document`` struct to avoid column name collisions, along with ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken``. Only ids and sizes are sorted: each source's sample is
    reduced to a cutoff key, which the full rows are then compared against.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and a source with
    multiple weights uses the largest. Null or negative sizes count as 0. Null or NaN quality defaults to 1, and
    rows with non-positive quality are sampled last. Rows with the same id, source and quality share a key and are
    sampled together. Documents are never truncated, however long. Empty input produces empty output.
    """
    quality = F.coalesce(F.nanvl(quality.cast("double"), F.lit(1.0)), F.lit(1.0))
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2**52
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        _source_key(),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.least(F.greatest(quality, F.lit(_LEAST_QUALITY)), F.lit(_MOST_QUALITY)).alias(
            "quality"
        ),
        (-F.log(uniform)).alias("draw"),
    ).withColumn("key", F.col("draw") / F.col("quality"))

    sampling_keys = materialize(
        keyed_docs.select("source_key", "size", "quality", "key")
    )
    targets = materialize(_targets(sampling_keys, weights, budget, max_epochs))
    sampling_plan = materialize(
        targets.join(_compute_cutoffs(sampling_keys, targets), "source_key", "left")
    )
    is_sampled = (_key_range() < F.col("last_range")) | (
        F.col("key") <= F.col("last_key")
    )
    copies = F.col("epochs") + F.when(is_sampled, 1).otherwise(0)
    mixed = lookup_join(keyed_docs, sampling_plan, "source_key", spread_by="draw")
    return mixed.select(
        "document",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Expand the output of ``mix_sources`` by repeating each original row ``copies`` times."""
    return mixed.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )


def _source_key() -> Column:
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _key_range() -> Column:
    """Bucket a source's n keys into about sqrt(n) similarly sized ranges, based on their expected distribution."""
    return F.floor(
        F.sqrt("documents") * -F.expm1(-F.col("key") * F.col("mean_quality"))
    )


def _targets(
    sampling_keys: DataFrame,
    weights: DataFrame,
    budget: float | None,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's target size, split into full ``epochs`` and a ``remainder``."""
    source_stats = sampling_keys.groupBy("source_key").agg(
        F.sum("size").alias("source_size"),
        F.count("*").alias("documents"),
        F.avg("quality").alias("mean_quality"),
    )
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    weighted = source_stats.join(
        valid_weights.groupBy(_source_key()).agg(F.max("weight").alias("weight")),
        "source_key",
        "left",
    )
    cap = F.col("source_size") * float(max_epochs)
    sources = materialize(
        weighted.withColumns(
            {"weight": F.expr("coalesce(double(weight), 0)"), "cap": cap}
        )
    )
    targets = sources.withColumn(
        "target",
        F.least("cap", F.col("weight") * _compute_target_per_weight(sources, budget)),
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    return targets.withColumns(
        {"epochs": epochs, "remainder": F.col("target") - epochs * F.col("source_size")}
    )


def _compute_target_per_weight(sources: DataFrame, budget: float | None) -> float:
    """Compute the target size per unit of weight, redistributing excess budget until no more sources hit their cap."""
    target_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= F.col("weight") * target_per_weight
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return target_per_weight
        target_per_weight = (
            (total_size if budget is None else budget) - capped_size
        ) / uncapped_weight
        prev_num_capped = num_capped


def _compute_cutoffs(sampling_keys: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, find the key range where the running sum reaches the remainder, and its last sampled key.

    The sum runs over range totals first and then within the cutoff range only, so no task sorts an entire source.
    """
    bucketed = lookup_join(
        sampling_keys, targets.filter("remainder > 0"), "source_key", "key"
    ).withColumn("range", _key_range())
    range_totals = bucketed.groupBy("source_key", "remainder", "range").agg(
        F.sum("size").alias("size")
    )
    cumulative = range_totals.withColumn(
        "before",
        _exclusive_running_sum(Window.partitionBy("source_key").orderBy("range")),
    )
    cutoff_ranges = cumulative.filter(
        "before < remainder AND remainder <= before + size"
    )
    cutoff_ranges = materialize(
        cutoff_ranges.selectExpr(
            "source_key", "range AS last_range", "remainder - before AS room"
        )
    )

    candidates = lookup_join(bucketed, cutoff_ranges, "source_key", "key").filter(
        "range = last_range"
    )
    key_totals = candidates.groupBy("source_key", "last_range", "room", "key").agg(
        F.sum("size").alias("size")
    )
    cumulative = key_totals.withColumn(
        "before",
        _exclusive_running_sum(Window.partitionBy("source_key").orderBy("key")),
    )
    last_key = F.expr("max(if(before + size / 2 < room, key, NULL)) AS last_key")
    return cumulative.groupBy("source_key", "last_range").agg(last_key)


def _exclusive_running_sum(window: WindowSpec) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")
