"""Versioned sets of related outputs that are published atomically.

Each version is written to a new directory and committed by a numbered pointer file. Readers follow
the highest-numbered pointer. Nothing is overwritten, so an interrupted write leaves the previous
version current, and a reader that has resolved a version keeps a consistent snapshot.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from leadoff.sources import files

_POINTER_DIR = "_published"


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new directory path and publish it as the current version if the block succeeds."""
    version_dir = f"editions/{uuid4().hex}"
    yield f"{folder}/{version_dir}"
    files.write_text_atomic(
        spark,
        _pointer_path(folder, _get_latest_version(spark, folder) + 1),
        version_dir,
    )


def resolve_current_version(spark: SparkSession, folder: str) -> str:
    """Return the directory of the latest published version, or `folder` if there is none."""
    version = _get_latest_version(spark, folder)
    return (
        f"{folder}/{files.read_text(spark, _pointer_path(folder, version))}"
        if version
        else folder
    )


def resolve_current_output(spark: SparkSession, path: str) -> str:
    """Resolve an output in the current version of its parent directory, falling back to `path`."""
    folder, _, name = path.rpartition("/")
    if not folder or folder.endswith(":/"):
        return path
    published_path = f"{resolve_current_version(spark, folder)}/{name}"
    return (
        published_path
        if published_path == path or files.exists(spark, published_path)
        else path
    )


def _get_latest_version(spark: SparkSession, folder: str) -> int:
    names = files.list_directory(spark, f"{folder}/{_POINTER_DIR}")
    return max((int(name) for name in names if name.isdigit()), default=0)


def _pointer_path(folder: str, version: int) -> str:
    return f"{folder}/{_POINTER_DIR}/{version:08d}"
