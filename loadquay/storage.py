"""File system operations missing from the DataFrame API, for any storage that Spark can read."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")
_CONCURRENT_LOOKUPS = 32


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``. Spark treats every input path as a glob."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def glob_root(pattern: str) -> str:
    """Return the base path before the first wildcard, or the whole path if it has none."""
    wildcard = _GLOB_CHARACTER.search(pattern)
    return (
        (posixpath.dirname(pattern[: wildcard.start()]) or ".") if wildcard else pattern
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an encoded, fully qualified URI without a trailing slash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def resolve_existing_paths(
    spark: SparkSession, paths: Sequence[str]
) -> list[str | None]:
    """Return each path fully qualified, or None if it does not exist. Lookups run concurrently."""
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = _hadoop_conf(spark)

    def resolve_path(path: str) -> str | None:
        hadoop_path = path_class(path)
        fs = hadoop_path.getFileSystem(hadoop_conf)
        if not fs.exists(hadoop_path):
            return None
        return fs.makeQualified(hadoop_path).toString()

    with ThreadPoolExecutor(_CONCURRENT_LOOKUPS) as pool:
        return list(pool.map(resolve_path, paths))


def total_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under a glob's matches, including hidden files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    get_summary = fs.getContentSummary
    return sum(
        match.getLen() if match.isFile() else get_summary(match.getPath()).getLength()
        for match in fs.globStatus(hadoop_path)
    )


def iter_non_empty_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield a glob's non-empty files, as base names or as paths relative to a matched folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    for match in fs.globStatus(hadoop_path):
        folder = match.getPath().getParent() if match.isFile() else match.getPath()
        stack = [match]
        while stack:
            entry = stack.pop()
            if entry.isDirectory():
                stack.extend(fs.listStatus(entry.getPath()))
            elif entry.getLen():
                yield entry.getPath().toString().removeprefix(folder.toString()).lstrip(
                    "/"
                )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Intended only for scratch folders the caller created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def _hadoop_conf(spark: SparkSession) -> Any:
    return spark._jsparkSession.sessionState().newHadoopConf()
