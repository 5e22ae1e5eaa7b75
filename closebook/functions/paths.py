"""Column expressions for parsing file paths. Vendors put the exchange or ticker in the path instead of the rows.

Both ``\\`` and ``/`` are treated as separators, because files are registered from both Windows and Unix hosts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.schema import MAX_TEXT_LENGTH


def _normalize_separators(path: Column | str) -> Column:
    return F.translate(path, "\\", "/")


def directory(path: Column | str) -> Column:
    """Return the directory with separators normalized to ``/``, or an empty string if there is no separator."""
    return F.regexp_extract(_normalize_separators(path), r"(?s)^(.*)/", 1)


def short_name(path: Column | str) -> Column:
    """Return the file name (the text after the last separator)."""
    return F.substring_index(_normalize_separators(path), "/", -1)


def stem(path: Column | str) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(short_name(path), r"\.[^.]*\z", "")


def first_token(path: Column | str) -> Column:
    """Return the part of the file name before the first dot."""
    return F.substring_index(short_name(path), ".", 1)


def name_prefix(path: Column | str) -> Column:
    """Return the file name prefix before the first underscore, or null if it is empty or there is no underscore."""
    return F.nullif(F.regexp_extract(short_name(path), "^([^_]+)_", 1), F.lit(""))


def parent_folder(path: Column | str) -> Column:
    """Return the parent folder's name, or null if the directory contains no separator."""
    folder = directory(path)
    return F.when(folder.contains("/"), F.substring_index(folder, "/", -1))


def is_valid_path(path: Column | str) -> Column:
    """Return true if the path fits the file table's length limit and has a dot somewhere after a separator."""
    return (F.length(path) <= MAX_TEXT_LENGTH) & _normalize_separators(path).like(
        "%/%.%"
    )


def in_fund_folder(path: Column | str) -> Column:
    """Return true if the path is under a folder whose name starts with ``ETFs`` (case-insensitive)."""
    return F.lower(directory(path)).contains("/etfs")
