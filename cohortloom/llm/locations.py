"""File access from executor tasks, where the Hadoop FileSystem API is unavailable."""

from __future__ import annotations

import pyarrow.fs as pafs

from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri.removeprefix("file:").removeprefix("//")
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
