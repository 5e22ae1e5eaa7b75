"""File system access from inside tasks, where Hadoop's file systems are unavailable."""

import sys

from pyarrow import fs as arrow_fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


def get_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the file system and path for a fully qualified location. File systems are cached for reuse."""
    scheme, _, rest = location.partition("://")
    host, slash, path = rest.partition("/")
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = arrow_fs.FileSystem.from_uri(root_uri)
    filesystem, root_path = _filesystem_cache[root_uri]
    return filesystem, root_path.rstrip("/") + slash + path


def get_output_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Call ``get_filesystem`` for an output folder, which must already exist and be visible to this executor."""
    filesystem, path = get_filesystem(location)
    if filesystem.get_file_info(path).type != arrow_fs.FileType.Directory:
        raise FileNotFoundError(
            f"This executor doesn't see {location}. It must be on a file system that all share."
        )
    return filesystem, path
