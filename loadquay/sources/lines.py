"""Read landed files as a *line table*: one row per physical line, with its file and line number.

Line 1 of a file is its header. Text is scanned once and numbered without a shuffle. A task cannot
know the line count of the preceding splits, so :func:`scan_lines` numbers each split from its own
``line_base``, which preserves order but leaves gaps. Jobs that output or persist line numbers make
them consecutive using staged rows.
"""

from __future__ import annotations

import math
import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadquay import storage
from loadquay.errors import UnreadableInputError
from loadquay.functions.text import DEFAULT_ENCODING, decode_text
from loadquay.names import to_sql_literal
from loadquay.operators.skew import estimate_size_bytes
from loadquay.scratch import staged
from loadquay.session import rebind_to_session, clone_session

LINE_SCHEMA = "file_name string, line_no bigint, line string, exported_at timestamp, arrived_at timestamp"
# The unique key of a line within one input, and the sort order from oldest to newest export.
LINE_KEY = ("file_name", "line_no")
LINE_ORDER = ("exported_at", "file_name", "line_no")
# The unique key of a line across inputs: ``source`` is the full file path.
LINE_IDENTITY = ("source", "line_no")
# The position columns of a scanned line, and a function that derives its actual ``line_no``.
SCAN_POSITION = ("file_name", "line_no", "source", "line_base")
Renumber = Callable[[DataFrame], DataFrame]

# Spark's readers skip hidden files. Of those, only marker files are known to contain no records.
_HIDDEN_FILE_PATTERN = re.compile(r"(?:^|/)(?:\.|_[^/=]*(?:/|$))|\._COPYING_$")
_MARKER_FILE_PATTERN = re.compile(
    r"(?:^|/)(?:_SUCCESS$|_temporary/|\.DS_Store$)|\.crc$|\._COPYING_$"
)
# A multipart file arrives as a folder with the file's name, containing part=0, part=1 and so on.
_PART_PREFIX = "part="
_PART_BITS = 39
_EXPORT_TIME_PREFIX = "/exported_at="
# Below this size, opening the file costs more than reading the split.
_MIN_SPLIT_BYTES = 512 << 10
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def scan_lines(
    spark: SparkSession,
    path: str,
    encoding: str = DEFAULT_ENCODING,
    name_prefixes: Sequence[str] = (),
    headerless: bool = False,
    allow_empty: bool = False,
) -> DataFrame:
    """Read a text file, folder or glob, or a stored line table if ``path`` ends in ``.parquet``.

    The result has the line table columns plus ``source`` and ``line_base``. For text input,
    ``file_name`` is relative to ``path``, and both timestamps default to the file's modification
    time. An ``exported_at=<time>`` folder overrides the export time.

    ``name_prefixes`` limits the scan to files whose name starts with one of the prefixes. Lines of
    ``headerless`` files are numbered from 2. Raises ``UnreadableInputError`` if Spark would skip a
    data file as hidden, or if the path contains no text and ``allow_empty`` is not set.
    """
    if _is_line_table(path):
        lines = with_scan_columns(
            spark.read.schema(f"{LINE_SCHEMA}, source string").parquet(path)
        )
    else:
        text_df = _read_text_files(spark, [path])
        _check_no_hidden_files(spark, path, text_df)
        if not (estimate_size_bytes(text_df) or allow_empty):
            raise UnreadableInputError(f"{path} holds no text")
        root = unquote(storage.full_uri(spark, storage.glob_root(path))).replace(
            ":///", ":/"
        )
        lines = _text_to_lines(spark, text_df, encoding, root, name_prefixes)
    predicates = [
        f"startswith(file_name, {to_sql_literal(prefix)})" for prefix in name_prefixes
    ]
    lines = lines.filter(" OR ".join(predicates) or "true")
    return lines.withColumn("line_no", F.expr("line_no + 1")) if headerless else lines


def scan_files(
    spark: SparkSession, sources: Sequence[str], encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Like :func:`scan_lines`, but for an explicit list of full file paths, which must exist."""
    for source in sources:
        if _HIDDEN_FILE_PATTERN.search(posixpath.basename(source)):
            raise UnreadableInputError(f"Spark cannot read {source} under this name")
    paths = [storage.escape_glob(source) for source in dict.fromkeys(sources)]
    return _text_to_lines(spark, _read_text_files(spark, paths), encoding)


@contextmanager
def staged_scan(
    spark: SparkSession, path: str, **options: object
) -> Iterator[tuple[DataFrame, Renumber]]:
    """Yield a reusable :func:`scan_lines` result and a function that renumbers its lines.

    Text input is staged until the context exits, so every pass reads the same snapshot. Renumbering
    requires a join, so apply it only to rows whose line numbers appear in the output.
    """
    lines = scan_lines(spark, path, **options)
    if _is_line_table(path):
        yield lines, lambda df: df.drop("line_base")
    else:
        with staged(lines) as staged_df:
            yield staged_df, partial(
                close_gaps, offsets=compute_split_offsets(staged_df)
            )


@contextmanager
def numbered_lines(
    spark: SparkSession, path: str, **options: object
) -> Iterator[DataFrame]:
    """Like :func:`staged_scan`, but yield every line with its actual line number."""
    with staged_scan(spark, path, **options) as (lines, renumber):
        yield renumber(lines)


def with_scan_columns(lines: DataFrame) -> DataFrame:
    """Add ``source`` and ``line_base`` to a line table. ``source`` defaults to ``file_name``."""
    source_expr = (
        "coalesce(source, file_name)" if "source" in lines.columns else "file_name"
    )
    return lines.withColumns({"source": F.expr(source_expr), "line_base": F.expr("0L")})


def compute_split_offsets(scanned: DataFrame) -> DataFrame:
    """Return the line number offset of each split after a file's first. Requires all data lines."""
    file_window = Window.partitionBy("source").orderBy("line_base")
    preceding_lines = F.sum("lines").over(file_window) - F.col("lines")
    return (
        scanned.groupBy("source", "line_base")
        .agg(F.expr("min(line_no) AS first_no"), F.expr("max(line_no) AS last_no"))
        .withColumn("lines", F.expr("last_no - IF(line_base = 0, 2, first_no) + 1"))
        .select(
            "source",
            "line_base",
            (preceding_lines + 2 - F.col("first_no")).alias("shift"),
        )
        .filter("line_base > 0")
    )


def close_gaps(scanned: DataFrame, offsets: DataFrame) -> DataFrame:
    """Convert ``line_no`` to actual line numbers using :func:`compute_split_offsets` output."""
    return (
        scanned.join(offsets, ["source", "line_base"], "left")
        .withColumn("line_no", F.expr("line_no + coalesce(shift, 0)"))
        .select(*(name for name in scanned.columns if name != "line_base"))
    )


def _is_line_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_text_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text in a cloned session to isolate the settings made by :func:`_configure_splits`."""
    # Cap listing parallelism; by default, Spark would launch one task per small folder.
    parallelism = str(2 * spark.sparkContext.defaultParallelism)
    session = clone_session(spark, {_LISTING_PARALLELISM_KEY: parallelism})
    return session.read.text(paths, recursiveFileLookup=True)


def _configure_splits(spark: SparkSession, text_df: DataFrame) -> int:
    """Configure one partition per split and return the number of tasks needed.

    A row's index in its partition is then its position in the split. Tasks get equal numbers of
    splits, and the first task gets the largest. To limit skew, splits are kept near the average
    file size, and the number per task is calculated as if every split were full.
    """
    max_task_bytes = spark._jconf.filesMaxPartitionBytes()
    total_bytes = estimate_size_bytes(text_df)
    num_files = len(text_df._jdf.inputFiles())
    split_bytes = min(
        max_task_bytes, max(_MIN_SPLIT_BYTES, 2 * total_bytes // max(num_files, 1))
    )
    text_df.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    text_df.sparkSession.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    text_df.sparkSession.conf.set("spark.sql.files.maxPartitionNum", 2**31 - 1)
    num_tasks = math.ceil(
        (total_bytes // split_bytes + num_files) / (max_task_bytes // split_bytes)
    )
    return max(spark.sparkContext.defaultParallelism, num_tasks)


def _check_no_hidden_files(spark: SparkSession, path: str, text_df: DataFrame) -> None:
    """Raise if Spark would skip a data file as hidden.

    File names are checked only if Spark's listing differs from storage in total size, or includes
    ``_metadata`` files, which Spark drops later.
    """
    listing = spark._jvm.scala.Predef.genericWrapArray(
        text_df._jdf.inputFiles()
    ).mkString()
    if (
        storage.total_size_bytes(spark, path) == estimate_size_bytes(text_df)
        and "_metadata" not in listing
    ):
        return
    for name in storage.iter_non_empty_files(spark, path):
        if _HIDDEN_FILE_PATTERN.search(name) and not _MARKER_FILE_PATTERN.search(name):
            raise UnreadableInputError(
                f"Spark would skip {name} in {path} for its name; rename it or narrow the path"
            )


def _text_to_lines(
    spark: SparkSession,
    text_df: DataFrame,
    encoding: str,
    root: str | None = None,
    name_prefixes: Sequence[str] = (),
) -> DataFrame:
    if b"\r\n".decode(encoding, "ignore") != "\r\n":
        raise UnreadableInputError(f"lines in {encoding} do not end in the usual bytes")
    num_tasks = _configure_splits(spark, text_df)
    if name_prefixes:
        # A path predicate lets Spark prune files without opening them. Paths are URL-encoded, so
        # match only the leading alphanumeric part of each prefix, which encoding leaves unchanged.
        pattern = "|".join(
            re.match("[A-Za-z0-9]*", prefix)[0] for prefix in name_prefixes
        )
        text_df = text_df.filter(f"_metadata.file_path RLIKE '/({pattern})'")
    scanned = text_df.selectExpr(
        "value",
        "_metadata.file_path AS uri",
        "_metadata.file_name AS leaf",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_modification_time AS modified_at",
        "monotonically_increasing_id() & (shiftleft(1L, 33) - 1) AS place",
    )
    return _with_line_metadata(
        rebind_to_session(spark, scanned).coalesce(num_tasks), encoding, root
    )


def _with_line_metadata(
    scanned: DataFrame, encoding: str, root: str | None
) -> DataFrame:
    """Derive each line's file and number. Runs per row, so paths are sliced as bytes for speed."""
    part_expr = f"IF(leaf LIKE '{_PART_PREFIX}%', try_cast(substr(leaf, {len(_PART_PREFIX) + 1}) AS long), NULL)"
    folder_expr = (
        "string(substr(binary(uri), 1, octet_length(uri) - octet_length(leaf) - 1))"
    )
    name_expr = "substring_index(source, '/', -1)"
    if root:
        relative_path_expr = f"string(substr(binary(source), {len(root.encode()) + 2}))"
        name_expr = f"coalesce(nullif({relative_path_expr}, ''), {name_expr})"
    raw_time = F.substring_index(
        F.substring_index("source", _EXPORT_TIME_PREFIX, -1), "/", 1
    )
    exported_at = F.when(
        F.col("uri").contains(_EXPORT_TIME_PREFIX),
        _unescape(raw_time).cast("timestamp"),
    )
    # At most n + 1 lines start in an n-byte split, so doubling the offset prevents collisions.
    line_base_expr = f"shiftleft(coalesce(part, 0), {_PART_BITS}) + 2 * split_start"
    return (
        scanned.selectExpr("*", f"{part_expr} AS part")
        .selectExpr("*", f"{line_base_expr} AS line_base")
        .withColumn(
            "source", _unescape(F.expr(f"IF(part IS NULL, uri, {folder_expr})"))
        )
        .select(
            F.expr(f"{name_expr} AS file_name"),
            F.expr("line_base + place + IF(line_base = 0, 1, 2) AS line_no"),
            decode_text(F.col("value"), encoding).alias("line"),
            exported_at.otherwise(F.col("modified_at")).alias("exported_at"),
            F.expr("modified_at AS arrived_at"),
            "source",
            "line_base",
        )
    )


def _unescape(text: Column) -> Column:
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)
