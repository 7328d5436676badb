"""Point-in-time URL filtering with blocklists and allowlists.

A list is a log of dated entries, each of which blocks, allows or delists a domain or a path in it.
An entry is valid from its date until that list's next entry for the same host and path. An as-of
join matches each capture to the entries valid on its fetch date, so reprocessing an old crawl
gives the same result regardless of later list updates.

Entries have daily granularity, which bounds the history of each host and path, and the join adds
at most one row per capture for each matching pattern. Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadquay.operators.skew import balanced_join
from loadquay.scratch import materialize

# In ascending precedence, to break ties between same-day entries or equally specific patterns.
ACTIONS = ("delist", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path up to the query.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^/?#:@\s]++)(?::\d*+)?+(?:(/[^?#]*+)|[?#]|\s*+\z)"
)
_IP_ADDRESS_PATTERN = r"\A(?:\[.*|[0-9.]+)\z"
_MICROS_PER_DAY = 86_400_000_000


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``(list_name, pattern, action, listed_on)`` rows to validity intervals.

    A pattern is a domain with an optional path, and also matches subdomains and subpaths. The
    result has ``list_name``, ``host``, ``path``, ``action``, ``valid_from`` and ``valid_to``,
    which is exclusive, or null for an open-ended interval.

    Entries are deduplicated. Those with an unparseable pattern, an unknown action or no date are
    ignored. A null ``list_name`` is treated as a list of its own.
    """
    actions = F.lit(list(ACTIONS))
    history_window = Window.partitionBy("list_name", "host", "path").orderBy(
        "valid_from"
    )
    return (
        entries.select(
            "list_name",
            extract_url_host("pattern").alias("host"),
            F.array_join(_resolve_path_segments("pattern"), "/").alias("path"),
            F.col("listed_on").cast("date").alias("valid_from"),
            F.array_position(actions, F.col("action")).cast("int").alias("strength"),
        )
        .filter("host IS NOT NULL AND valid_from IS NOT NULL AND strength > 0")
        .groupBy("list_name", "host", "path", "valid_from")
        .agg(F.element_at(actions, F.max("strength")).alias("action"))
        .withColumn("valid_to", F.lead("valid_from").over(history_window))
        .filter("action != 'delist'")
        .select("list_name", "host", "path", "action", "valid_from", "valid_to")
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each ``(page_id, url, fetched_at)`` row against the entries active on its UTC date.

    Returns these columns plus ``verdict``, ``n_active`` (the number of active entries matching the
    URL), and the deciding entry's ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``.
    Precedence is longest host, longest path, block over allow, newest entry, then last list by
    name. Host matching ignores case, port and a trailing dot; paths match by whole segments.
    Percent escapes and ``.`` and ``..`` segments are resolved first, so they cannot bypass an entry.

    The verdict is ``invalid_url`` for a null, empty or unparseable URL, else ``undated`` for a null
    timestamp, else ``blocked``, ``allowed`` or ``unlisted``. There is no URL length limit.
    Duplicate rows and rows with a null ``page_id`` are preserved, other columns are ignored, and an
    empty list leaves every capture unlisted.
    """
    interval = F.struct(
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
        "action",
        "valid_from",
        "list_name",
        "valid_to",
        F.concat_ws("/", "host", F.nullif("path", F.lit(""))).alias("pattern"),
    )
    patterns = materialize(
        build_validity_intervals(entries)
        .groupBy("host", "path")
        .agg(F.collect_list(interval).alias("intervals"))
    )
    day = F.expr(
        f"date_from_unix_date(int(floor(unix_micros(fetched_at) / {_MICROS_PER_DAY}D)))"
    )
    active_intervals = F.filter(
        "intervals",
        lambda i: (i["valid_from"] <= day)
        & (i["valid_to"].isNull() | (day < i["valid_to"])),
    )
    verdict = """CASE WHEN NOT readable THEN 'invalid_url'
                      WHEN fetched_at IS NULL THEN 'undated'
                      WHEN entry.action = 'block' THEN 'blocked'
                      WHEN entry.action = 'allow' THEN 'allowed'
                      ELSE 'unlisted' END"""
    return (
        balanced_join(
            _explode_url_ancestors(captures, patterns), patterns, ["host", "path"]
        )
        .withColumn("active", active_intervals)
        .groupBy("page_id", "url", "fetched_at")
        .agg(
            F.expr("count_if(is_first) AS copies"),
            F.expr("count(host) > 0 AS readable"),
            F.expr("coalesce(sum(array_size(active)), 0) AS matches"),
            F.expr("max(array_max(active)) AS entry"),
        )
        .withColumn("copy", F.expr("explode(sequence(1, copies))"))
        .selectExpr(
            "page_id",
            "url",
            "fetched_at",
            f"{verdict} AS verdict",
            "matches DIV copies AS n_active",
            *(
                f"entry.{field}"
                for field in ("list_name", "pattern", "valid_from", "valid_to")
            ),
        )
    )


def extract_url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a trailing dot, or null if it has none."""
    host = F.btrim(
        F.lower(_percent_decode(F.regexp_extract(url, _URL_PATTERN, 1))), F.lit(".")
    )
    return F.nullif(host, F.lit(""))


def _resolve_path_segments(url: Column | str) -> Column:
    """Return the normalized path segments of a URL, resolving dot segments from right to left."""

    def prepend_segment(acc: Column, segment: Column) -> Column:
        path, levels_up = acc["path"], acc["climbs"]
        return (
            F.when(segment.isin("", "."), acc)
            .when(segment == "..", _make_path_state(path, levels_up + 1))
            .when(levels_up > 0, _make_path_state(path, levels_up - 1))
            .otherwise(_make_path_state(F.concat_ws("/", segment, path), levels_up))
        )

    segments = F.split(
        F.rtrim(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)), "/"
    )
    reversed_segments = F.reverse(F.transform(segments, _percent_decode))
    state = F.aggregate(
        reversed_segments, _make_path_state(F.lit(""), F.lit(0)), prepend_segment
    )
    return F.array_remove(F.split(state["path"], "/"), "")


def _make_path_state(path: Column, levels_up: Column) -> Column:
    return F.struct(path.alias("path"), levels_up.alias("climbs"))


def _percent_decode(part: Column) -> Column:
    """Decode percent escapes except ``%2F``. Input with a malformed escape is left unchanged."""
    escaped = F.replace(
        F.regexp_replace(part, "%2[Ff]", "%252F"), F.lit("+"), F.lit("%2B")
    )
    return F.coalesce(F.try_url_decode(escaped), part)


def _explode_url_ancestors(captures: DataFrame, patterns: DataFrame) -> DataFrame:
    """Explode captures by host suffix and path prefix, up to the maximum depth in ``patterns``."""
    host_depth, path_depth = patterns.selectExpr(
        "coalesce(max(size(split(host, '[.]'))), 1)",
        "coalesce(max(size(array_remove(split(path, '/'), ''))), 0)",
    ).first()
    host = F.col("host")
    labels = F.when(host.isNull() | host.rlike(_IP_ADDRESS_PATTERN), F.array(host))
    return (
        captures.select("page_id", "url", F.col("fetched_at").cast("timestamp"))
        .withColumns(
            {"host": extract_url_host("url"), "segments": _resolve_path_segments("url")}
        )
        .withColumn("labels", labels.otherwise(F.split(host, r"\.")))
        .withColumn(
            "n_labels",
            F.expr(f"explode(sequence(1, least(size(labels), {host_depth})))"),
        )
        .withColumn(
            "depth",
            F.expr(f"explode(sequence(0, least(size(segments), {path_depth})))"),
        )
        .selectExpr(
            "page_id",
            "url",
            "fetched_at",
            "nullif(array_join(slice(labels, -n_labels, n_labels), '.'), '') AS host",
            "array_join(slice(segments, 1, depth), '/') AS path",
            "n_labels = 1 AND depth = 0 AS is_first",
        )
    )
