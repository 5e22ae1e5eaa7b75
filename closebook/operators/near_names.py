"""Fuzzy name matching: find all pairs within an edit distance of two, without a cross join.

Split the longer name into equal segments. Two edits affect at most two of them, so the text before, between and
after those two also appears in the other name, at nearly the same offset. For each choice of two masked
segments, names are bucketed by the unmasked text and compared only within a bucket.

Many company names share a suffix, which skews some buckets. Oversized buckets are refined instead of compared:
their two masked segments are halved, leaving more text to distinguish names. Once segments are single characters,
names in a bucket differ in only two positions, so the comparison cost is proportional to the output size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.text import normalize_text
from closebook.operators.relational import union_all
from closebook.operators.skew import get_shuffle_partitions
from closebook.scratch import materialize

_MAX_EDITS = 2
# The six ways to mask two of the four halves of segments i and j.
_SEGMENT_SPLITS = (
    ("2 * i", "2 * i + 1"),
    ("2 * j", "2 * j + 1"),
    *((f"2 * i + {left}", f"2 * j + {right}") for left in (0, 1) for right in (0, 1)),
)


def find_similar_names(
    symbols: DataFrame, min_length: int = 8, crowded_above: int = 64
) -> DataFrame:
    """Return pairs of normalized names one or two edits apart, with the symbol count for each name.

    The bucket size threshold ``crowded_above`` trades comparisons for refinement passes; it never changes the result.
    """
    names = symbols.select(normalize_text("name").alias("name")).filter(
        F.length("name") >= min_length
    )
    name_counts = names.groupBy("name").agg(F.count("*").alias("symbols"))
    # "shortfall" is how many characters shorter a name is than its candidate matches.
    masks = name_counts.selectExpr(
        "*", f"explode(sequence(0, {_MAX_EDITS})) AS shortfall", "0L AS i", "1L AS j"
    )
    num_segments, match_dfs = 2, []
    while True:
        num_segments *= 2
        entries = materialize(
            _assign_buckets(_split_masked_segments(masks), num_segments)
        )
        oversized_buckets = materialize(
            entries.filter("is_anchor AND can_refine")
            .groupBy("bucket")
            .count()
            .filter(F.col("count") > crowded_above)
        )
        match_dfs.append(
            _compare_within_buckets(
                entries.join(oversized_buckets, "bucket", "left_anti")
            )
        )
        if oversized_buckets.isEmpty():
            return union_all(match_dfs).distinct()
        masks = entries.join(oversized_buckets, "bucket", "left_semi")


def _split_masked_segments(masks: DataFrame) -> DataFrame:
    splits_sql = ", ".join(
        f"named_struct('i', {i}, 'j', {j})" for i, j in _SEGMENT_SPLITS
    )
    # Rows fan out from here, so fix the partition count to stop Spark from coalescing small partitions.
    repartitioned = masks.repartition(
        get_shuffle_partitions(masks.sparkSession), "name", "shortfall"
    )
    return repartitioned.selectExpr(
        "name", "symbols", "shortfall", f"inline(array({splits_sql}))"
    ).distinct()


def _assign_buckets(masks: DataFrame, num_segments: int) -> DataFrame:
    """Bucket names by a hash of their unmasked text.

    An *anchor* is a name segmented as is. Other entries allow for insertions or deletions in the masked segments.
    """

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * width DIV {num_segments})"

    prefix = f"left(name, {offset_sql('i')})"
    middle = f"substr(name, {offset_sql('i + 1')} + shift + 1, {offset_sql('j')} - {offset_sql('i + 1')})"
    suffix = f"right(name, width - {offset_sql('j + 1')})"
    return (
        masks.selectExpr(
            "*",
            "length(name) + shortfall AS width",
            "explode(sequence(-1, 1 - shortfall)) AS shift",
        )
        .filter(
            f"{offset_sql('i + 1')} + shift >= {offset_sql('i')} AND {offset_sql('j + 1')} - shortfall >= {offset_sql('j')} + shift"
        )
        .selectExpr(
            *masks.columns,
            f"xxhash64(width, i, j, {prefix}, {middle}, {suffix}) AS bucket",
            "shortfall = 0 AND shift = 0 AS is_anchor",
            f"width > {num_segments} AS can_refine",
        )
    )


def _compare_within_buckets(entries: DataFrame) -> DataFrame:
    anchors = entries.filter("is_anchor").selectExpr(
        "bucket", "struct(name, symbols) AS anchor"
    )
    candidates = entries.selectExpr("bucket", "struct(name, symbols) AS other")
    return (
        anchors.join(candidates, "bucket")
        .filter("anchor.name != other.name")
        .selectExpr(
            "least(anchor, other) AS a",
            "greatest(anchor, other) AS b",
            f"levenshtein(anchor.name, other.name, {_MAX_EDITS}) AS distance",
        )
        .filter("distance > 0")
        .select("a.name", "b.name", "distance", "a.symbols", "b.symbols")
        .toDF("name_a", "name_b", "distance", "symbols_a", "symbols_b")
    )
