"""Executor-side file access through Arrow file systems, since Python workers cannot call the Hadoop API."""

import re
from functools import cache

from pyarrow import fs

_LOCATION_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?)?(?P<path>/.*)",
    re.DOTALL,
)

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    arrow_fs, root = _connect(_ARROW_SCHEMES.get(scheme, scheme), authority or "")
    return arrow_fs, root.rstrip("/") + path


@cache
def _connect(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")
