"""Validate requests to add sources and to register files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.audit import Audit
from closebook.functions.paths import is_valid_path
from closebook.functions.text import normalize_text
from closebook.operators.numbering import number_rows
from closebook.scratch import materialize


def build_file_records(files: DataFrame, audit: Audit) -> DataFrame:
    """Build unaltered, unlocked file table rows with audit columns from ``file_name`` and ``source_id``."""
    return audit.stamp(files).withColumns(
        {"is_altered": F.lit(False), "is_locked": F.lit(False)}
    )


def validate_file_requests(requests: DataFrame, sources: DataFrame) -> DataFrame:
    """Assign each ``path`` and ``source_id`` a ``status``: registered, unknown_source or bad_name."""
    known_sources = sources.selectExpr("source_id", "true AS is_known")
    status = (
        F.when(F.isnull("is_known"), "unknown_source")
        .when(is_valid_path("path"), "registered")
        .otherwise("bad_name")
    )
    return requests.join(known_sources, "source_id", "left").select(
        "path", "source_id", status.alias("status")
    )


def resolve_parents(requests: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``parent_id``: the lowest source id matching ``parent`` by name, falling back to id; null if none matches."""
    by_name = sources.select(
        normalize_text("name").alias("_parent"), F.lit(1).alias("choice"), "source_id"
    )
    by_id = sources.selectExpr("string(source_id)", "2", "source_id")
    best_match = F.min_by("source_id", F.struct("choice", "source_id"))
    parents = by_name.union(by_id).groupBy("_parent").agg(best_match.alias("parent_id"))
    return (
        requests.withColumn("_parent", normalize_text("parent"))
        .join(parents, "_parent", "left")
        .drop("_parent")
    )


def validate_source_requests(requests: DataFrame, sources: DataFrame) -> DataFrame:
    """Assign each request its ``parent_id``, its final ``source_id`` and a ``status``, added or refused.

    A request has a unique ``request_id``, a ``name``, a ``parent`` and an optional ``source_id``. It is refused
    if it has no name, or if that id already exists or was granted to an earlier request. Requests without
    an id get sequential ids in request order, starting after the highest stored or granted id.
    """
    explicit_id_requests = requests.filter("name IS NOT NULL AND source_id IS NOT NULL")
    granted_ids = (
        explicit_id_requests.join(sources, "source_id", "left_anti")
        .groupBy(F.col("source_id").alias("granted_id"))
        .agg(F.min("request_id").alias("request_id"))
    )
    is_accepted = "name IS NOT NULL AND (source_id IS NULL OR granted_id IS NOT NULL)"
    validated = materialize(
        resolve_parents(requests, sources)
        .join(granted_ids, "request_id", "left")
        .withColumns(
            {
                "status": F.expr(f"if({is_accepted}, 'added', 'refused')"),
                "source_id": F.col("granted_id"),
            }
        )
        .drop("granted_id")
    )
    used_ids = sources.select("source_id").union(validated.select("source_id"))
    max_id = used_ids.agg(F.coalesce(F.max("source_id"), F.lit(-1))).first()[0]
    needs_id = F.expr("status = 'added' AND source_id IS NULL")
    numbered = number_rows(
        validated.filter(needs_id), "source_id", ["request_id"], after=max_id
    ).rows
    return numbered.unionByName(validated.filter(~needs_id))
