"""Inspection of delivered ZIP archives without loading them.

A load rejects a corrupt archive entirely. This module identifies the corrupt members, so that only those need to be
redelivered, and detects members that were already delivered in another archive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.skew import lookup_join, get_shuffle_partitions
from closebook.scratch import materialize
from closebook.sources import feeds, tasks
from closebook.sources.formats import distribute_members
from closebook.sources.landing import Landing


def inspect_archives(landing: Landing) -> DataFrame:
    """Return one row per member of each ZIP archive in a delivery, whether or not the archive matches a ``feed``.

    ``status`` is ``records`` for a ``.csv`` member, ``other`` for notes and folders, or ``damaged``. An archive with an
    unreadable directory is reported as a single damaged member 0, and an empty archive produces no rows.
    ``is_loadable`` is false for all members of an archive if any of them is damaged. ``size_bytes`` and ``lines``
    (including the header) are computed from the decompressed content of valid members. If a valid, non-empty member
    duplicates the content of an earlier one, ordered by path and member number, ``copy_of_path`` and
    ``copy_of_member_no`` identify the first occurrence.
    """
    zip_files = (
        feeds.list_files_with_feed(landing)
        .filter("endswith(lower(path), '.zip')")
        .select("path", "feed")
    )
    archives = materialize(landing.locate(materialize(zip_files)))
    num_partitions = get_shuffle_partitions(archives.sparkSession)
    locations = archives.repartition(num_partitions, "location").selectExpr(
        "hash(location) AS file_no", "location"
    )
    members = materialize(
        distribute_members(locations, num_partitions).mapInArrow(
            tasks.check_members, tasks.CHECKED_COLUMNS
        )
    )

    archive_status = members.groupBy("location").agg(
        F.expr("every(status != 'damaged') AS is_loadable")
    )
    members = materialize(
        lookup_join(
            members,
            materialize(archives.join(archive_status, "location")),
            "location",
            "member_no",
        )
    )
    member_key = F.struct("path", "member_no")
    by_digest = members.filter("size_bytes > 0").groupBy("digest")
    duplicates = materialize(
        by_digest.agg(
            F.min(member_key).alias("first"), F.count("*").alias("copies")
        ).filter("copies > 1")
    )
    original_key = F.when(F.col("first") != member_key, F.col("first"))
    return lookup_join(
        members.withColumn("place", member_key), duplicates, "digest", "place", "left"
    ).select(
        *(
            "path",
            "feed",
            "member_no",
            "member",
            "status",
            "is_loadable",
            "size_bytes",
            "lines",
        ),
        original_key["path"].alias("copy_of_path"),
        original_key["member_no"].alias("copy_of_member_no"),
    )
