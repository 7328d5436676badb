"""Document fingerprints for recovering the paragraphs that differ between versions.

The fingerprint is an invertible Bloom lookup table (IBLT). Each paragraph's digest is inserted into
three cells, and each cell stores a count, the XOR of its digests and the XOR of their checksums.
Subtracting two sketches cancels all common paragraphs. The difference is decoded by peeling: a pure
cell (one with a single digest) yields that digest, and removing it can make more cells pure. If
decoding fails, it is retried with a larger table. See Eppstein et al., "What's the Difference?
Efficient Set Reconciliation without Prior Context" (2011).

All operations are built-in Spark expressions on a single row, and each step sorts its cells once,
so the cost is O(n log n) in the number of paragraphs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadquay.names import generate_unique_name

# A table of 48 cells can decode about 25 differing paragraphs.
DEFAULT_CELLS = 48

_CELLS_PER_DIGEST = 3
_GROWTH_FACTOR = 4
# The last attempt uses over a billion times as many cells as the first.
_MAX_ATTEMPTS = 16
# A lightly loaded table decodes in a few rounds. If more are needed, retry with a larger table.
_PEELING_ROUNDS = 12


def hash_paragraphs(text: Column | str) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs (its trimmed, non-blank lines)."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    paragraphs = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.array_distinct(
        F.transform(F.array_remove(paragraphs, ""), lambda p: F.xxhash64(p))
    )


def build_sketch(digests: Column, n_cells: Column | int = DEFAULT_CELLS) -> Column:
    """Build an IBLT of size ``n_cells`` and return its non-empty cells, sorted by index."""
    return _merge_cell_entries(_build_cell_entries(digests, 1, n_cells))


def subtract_sketches(old: Column, new: Column) -> Column:
    """Subtract two sketches of equal size to get the sketch of their symmetric difference."""
    negated = F.transform(
        new, lambda c: _make_cell(c["cell"], -c["count"], c["digests"], c["checks"])
    )
    return _merge_cell_entries(F.concat(old, negated))


def peel_sketch(difference: Column, n_cells: Column | int = DEFAULT_CELLS) -> Column:
    """Decode a difference sketch into ``removed`` and ``added`` digests.

    Undecoded cells are returned in ``rest``. Both digest lists are complete if ``rest`` is empty.
    """

    def peel_digests(state: Column, removed: Column, added: Column) -> Column:
        negated = F.concat(
            _build_cell_entries(removed, -1, n_cells),
            _build_cell_entries(added, 1, n_cells),
        )
        return _make_peel_state(
            F.concat(state["removed"], removed),
            F.concat(state["added"], added),
            _merge_cell_entries(F.concat(state["rest"], negated)),
        )

    def peel_once(state: Column, _: Column) -> Column:
        return _let(
            F.array(
                _get_pure_cell_digests(state["rest"], 1),
                _get_pure_cell_digests(state["rest"], -1),
            ),
            lambda pure_digests: F.when(
                F.size(F.flatten(pure_digests)) == 0, state
            ).otherwise(peel_digests(state, pure_digests[0], pure_digests[1])),
        )

    rounds = F.sequence(F.lit(1), F.lit(_PEELING_ROUNDS))
    return F.aggregate(
        rounds,
        _make_peel_state(_empty_digest_array(), _empty_digest_array(), difference),
        peel_once,
    )


def reconcile_fingerprints(
    old: Column, new: Column, n_cells: int = DEFAULT_CELLS
) -> Column:
    """Recover the difference between two results of :func:`build_fingerprint`.

    The returned struct has the ``removed`` and ``added`` digests, ``cells`` (the table size that
    decoded successfully) and ``likeness`` (the Jaccard similarity of the paragraph sets, or 1 if
    both are empty).
    """

    def try_decode(size: Column) -> Column:
        entries = _build_cell_entries(old["digests"], 1, size), _build_cell_entries(
            new["digests"], -1, size
        )
        resized = _merge_cell_entries(F.concat(*entries))
        difference = F.when(
            size == n_cells, subtract_sketches(old["sketch"], new["sketch"])
        ).otherwise(resized)
        return F.struct(
            peel_sketch(difference, size).alias("peeled"), size.alias("cells")
        )

    def retry_decode(last_attempt: Column, size: Column) -> Column:
        is_decoded = last_attempt.isNotNull() & (
            F.size(last_attempt["peeled"]["rest"]) == 0
        )
        return F.when(is_decoded, last_attempt).otherwise(try_decode(size))

    def build_result(last_attempt: Column) -> Column:
        removed = last_attempt["peeled"]["removed"]
        added = last_attempt["peeled"]["added"]
        old_count = F.size(old["digests"])
        similarity = F.try_divide(
            old_count - F.size(removed), old_count + F.size(added)
        )
        result = F.struct(
            F.sort_array(removed).alias("removed"),
            F.sort_array(added).alias("added"),
            last_attempt["cells"].alias("cells"),
            F.coalesce(similarity, F.lit(1.0)).alias("likeness"),
        )
        decode_failed = F.size(last_attempt["peeled"]["rest"]) > 0
        return F.when(
            decode_failed, F.raise_error("no sketch could be peeled")
        ).otherwise(result)

    sizes = F.lit(
        [n_cells * _GROWTH_FACTOR**attempt for attempt in range(_MAX_ATTEMPTS)]
    )
    cell_schema = "struct<cell long, count int, digests long, checks int>"
    state_schema = (
        f"struct<removed array<long>, added array<long>, rest array<{cell_schema}>>"
    )
    initial_value = F.lit(None).cast(f"struct<peeled {state_schema}, cells long>")
    return F.aggregate(sizes, initial_value, retry_decode, build_result)


def build_fingerprint(text: Column | str, n_cells: int = DEFAULT_CELLS) -> Column:
    """Return a text's ``sketch`` and the paragraph ``digests`` needed to build a larger one."""
    if n_cells < _CELLS_PER_DIGEST:
        raise ValueError(f"a sketch needs at least {_CELLS_PER_DIGEST} cells")
    return _let(
        hash_paragraphs(text),
        lambda digests: F.struct(
            build_sketch(digests, n_cells).alias("sketch"), digests.alias("digests")
        ),
    )


def serialize_sketch(sketch: Column, n_cells: int = DEFAULT_CELLS) -> Column:
    """Serialize a sketch as its size, then ``cell:count:digests:checks`` per non-empty cell."""
    fields = ("cell", "count", "digests", "checks")
    serialized = F.transform(
        sketch, lambda cell: F.concat_ws(":", *(cell[name] for name in fields))
    )
    return F.concat_ws(" ", F.lit(str(n_cells)), serialized)


def compare_versions(
    versions: DataFrame,
    old_col: str = "text",
    new_col: str = "new_text",
    n_cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Compare two text columns and add ``removed``, ``added``, ``cells`` and ``likeness`` columns.

    Texts are compared as sets of paragraphs, ignoring order and duplicates. Null, empty or blank
    text has no paragraphs, and long text is not truncated. Rows are processed independently, so
    duplicate rows are preserved and empty input returns an empty DataFrame. Other columns pass
    through, including nulls, but any named like one of the four output columns are overwritten.
    """
    fingerprints = F.array(
        build_fingerprint(old_col, n_cells), build_fingerprint(new_col, n_cells)
    )
    diff_col = generate_unique_name("difference")
    compared = versions.withColumn(
        diff_col,
        _let(
            fingerprints, lambda pair: reconcile_fingerprints(pair[0], pair[1], n_cells)
        ),
    )
    fields = ("removed", "added", "cells", "likeness")
    return compared.withColumns(
        {field: F.col(diff_col)[field] for field in fields}
    ).drop(diff_col)


def _build_cell_entries(digests: Column, count: int, n_cells: Column | int) -> Column:
    """Return one entry per digest in each of three subtables, so a digest's cells are distinct."""
    subtable_size = F.floor(F.lit(n_cells) / _CELLS_PER_DIGEST)

    def build_digest_entries(digest: Column) -> Column:
        indices = (
            F.pmod(F.xxhash64(F.lit(i), subtable_size, digest), subtable_size)
            + i * subtable_size
            for i in range(_CELLS_PER_DIGEST)
        )
        return F.array(
            *(
                _make_cell(index, F.lit(count), digest, F.hash(digest))
                for index in indices
            )
        )

    return F.flatten(F.transform(digests, build_digest_entries))


def _merge_cell_entries(entries: Column) -> Column:
    """Aggregate entries by cell index and drop the cells that cancel to zero."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        return _make_cell(
            entry["cell"],
            acc["count"] + entry["count"],
            acc["digests"].bitwiseXOR(entry["digests"]),
            acc["checks"].bitwiseXOR(entry["checks"]),
        )

    def merge_runs(ordered: Column, starts: Column) -> Column:
        def merge_run(start: Column, run_index: Column) -> Column:
            end = F.coalesce(F.get(starts, run_index + 1), F.size(ordered))
            return F.aggregate(
                F.slice(ordered, start + 2, end - start - 1),
                ordered[start],
                merge_entry,
            )

        return F.transform(starts, merge_run)

    def find_run_starts(ordered: Column) -> Column:
        def mark_run_start(entry: Column, index: Column) -> Column:
            return F.when(
                ~F.get(ordered, index - 1)["cell"].eqNullSafe(entry["cell"]), index
            )

        return F.array_compact(F.transform(ordered, mark_run_start))

    merged = _let(
        F.sort_array(entries),
        lambda ordered: _let(
            find_run_starts(ordered), lambda starts: merge_runs(ordered, starts)
        ),
    )
    return F.filter(
        merged, lambda c: (c["count"] != 0) | (c["digests"] != 0) | (c["checks"] != 0)
    )


def _get_pure_cell_digests(sketch: Column, count: int) -> Column:
    """Return the digests of pure (single-digest) cells with this count, verified by checksum."""
    pure_cells = F.filter(
        sketch, lambda c: (c["count"] == count) & (F.hash(c["digests"]) == c["checks"])
    )
    return F.array_distinct(pure_cells["digests"])


def _make_cell(
    index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return F.struct(
        index.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _make_peel_state(removed: Column, added: Column, remaining_cells: Column) -> Column:
    return F.struct(
        removed.alias("removed"), added.alias("added"), remaining_cells.alias("rest")
    )


def _empty_digest_array() -> Column:
    return F.array().cast("array<long>")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however many times ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), body)[0]
