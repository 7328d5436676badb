"""Secret scanning with a trigram index that limits each rule to candidate documents.

An inverted index maps each trigram to the documents containing it. Each rule's regex is converted
to a Boolean trigram query, the posting lists are intersected to find candidates, and the regex then
verifies them. Rules with no required trigrams fall back to a full scan.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadquay.llm.batches import (
    map_batches,
    sizes_to_offsets,
    find_run_starts,
    sanitize_text,
)
from loadquay.llm.trigram_query import MATCH_ALL, Condition, build_trigram_query
from loadquay.operators.skew import balanced_join
from loadquay.scratch import materialize

_MASK_BITS = 64


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports capture ``group`` of each ``pattern`` match as a secret.

    The group must have at least ``min_length`` characters. If ``measured_group`` is set, the length
    check applies to that group instead. Matches are leftmost and non-overlapping. Character classes
    and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    measured_group: int | None = None

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield ``(kind, start, end)`` for each secret this rule finds in ``text``."""
        length_group = (
            self.group if self.measured_group is None else self.measured_group
        )
        for match in self._expression.finditer(text):
            if match.end(length_group) - match.start(length_group) >= self.min_length:
                yield self.kind, *match.span(self.group)

    @cached_property
    def _expression(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        measured_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published key and token formats. Each has required trigrams, so it adds very little scan cost.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    SecretRule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +([\w.~+/=-]{16,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]{1,128}:([^\s/@]{3,128})@", group=1),
)


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Return ``(trigram, doc_ids)`` posting lists for the given trigrams, or for all by default.

    Each trigram is encoded as a big-endian integer. Postings are emitted as one row per trigram and
    document batch, which avoids both a shuffle and oversized rows for very common trigrams.
    """
    target_codes = (
        None if trigrams is None else [_trigram_to_int(trigram) for trigram in trigrams]
    )

    def build_postings(batch: pa.RecordBatch) -> dict:
        texts = pc.ascii_lower(batch["text"]).cast(pa.binary()).to_pylist()
        ends = sizes_to_offsets([len(text) for text in texts])[1:]
        data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        if target_codes is None:
            positions = np.arange(len(codes))
        else:
            is_target = np.zeros(1 << 24, bool)
            is_target[target_codes] = True
            positions = np.flatnonzero(is_target.take(codes))
        rows = ends.searchsorted(positions, "right")
        within_text = positions + 3 <= ends[rows]
        postings = np.sort(
            (codes[positions].astype(np.int64) << 32 | rows)[within_text]
        )
        postings = postings[find_run_starts(postings)]
        starts = find_run_starts(postings >> 32)
        offsets = np.append(starts, len(postings)).astype(np.int32)
        doc_ids = batch["doc_id"].take(postings & 0xFFFFFFFF)
        return {
            "trigram": (postings[starts] >> 32).astype(np.int32),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
        }

    return map_batches(
        _select_texts(docs), build_postings, "trigram int, doc_ids array<long>"
    )


def find_candidates(index: DataFrame, queries: Sequence[Condition]) -> DataFrame:
    """Return ``(doc_id, queries)`` with the indices of the trigram queries each document satisfies.

    All queries are evaluated in one pass by aggregating each document's postings into a bitmask.
    """
    trigrams = sorted(
        _trigram_to_int(trigram) for trigram in _get_query_trigrams(queries)
    )
    bit_by_trigram = {trigram: bit for bit, trigram in enumerate(trigrams)}

    def build_predicate(part: Condition | bytes) -> Column:
        if isinstance(part, Condition):
            combine = operator.and_ if part.needs_all else operator.or_
            return reduce(
                combine, map(build_predicate, part.parts), F.lit(part.needs_all)
            )
        mask, bit = divmod(bit_by_trigram[_trigram_to_int(part)], _MASK_BITS)
        return F.expr(f"bit_get(mask_{mask}, {bit}) = 1")

    masks = [
        F.expr(
            f"bit_or(IF(bit DIV {_MASK_BITS} = {mask}, shiftleft(1L, bit), 0)) AS mask_{mask}"
        )
        for mask in range(len(trigrams) // _MASK_BITS + 1)
    ]
    bit = (
        F.array_position(F.lit(trigrams).cast("array<int>"), F.col("trigram")).cast(
            "int"
        )
        - 1
    )
    query_ids = F.array(
        *(F.when(build_predicate(query), i) for i, query in enumerate(queries))
    )
    return (
        index.filter(F.col("trigram").isin(trigrams))
        .withColumn("bit", bit)
        .select("bit", F.explode("doc_ids").alias("doc_id"))
        .groupBy("doc_id")
        .agg(*masks)
        .select(
            "doc_id", F.array_compact(query_ids.cast("array<int>")).alias("queries")
        )
        .filter("size(queries) > 0")
    )


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, secrets)`` for each ``(doc_id, text)`` row.

    Each secret has a ``kind`` and ``start`` and ``end`` offsets in code points. Secrets are sorted
    by start offset, then by rule order, and spans of different kinds may overlap. A precomputed
    ``index`` of all trigrams in these documents works with any rules. If omitted, only the trigrams
    the rules need are indexed.

    Null and empty texts have no secrets, and long texts are scanned in full. Rows with the same
    ``doc_id``, including null, share postings but are verified and returned separately. Other
    columns are ignored, and empty input produces empty output.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    indexed = list(queries)
    if index is None:
        index = build_trigram_index(docs, _get_query_trigrams(queries.values()))
    candidates = materialize(find_candidates(index, list(queries.values())))
    unindexed = [rule for rule in rules if rule not in queries]

    def scan_batch(batch: pa.RecordBatch) -> dict:
        secrets = []
        for text, query_ids in zip(
            batch["text"].to_pylist(), batch["queries"].to_pylist()
        ):
            doc_rules = unindexed
            if query_ids:
                doc_rules = sorted(
                    [*unindexed, *(indexed[i] for i in query_ids)], key=rules.index
                )
            spans = (span for rule in doc_rules for span in rule.spans(text))
            secrets.append(sorted(spans, key=lambda span: span[1]))
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
        )
        return {
            "doc_id": batch["doc_id"],
            "secrets": pa.array(secrets, pa.list_(span_type)),
        }

    schema = "doc_id long, secrets array<struct<kind string, start long, end long>>"
    return map_batches(
        balanced_join(_select_texts(docs), candidates, ["doc_id"]), scan_batch, schema
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitize_text())


def _get_query_trigrams(queries: Collection[Condition]) -> set[bytes]:
    return set().union(*(query.trigrams for query in queries))


def _trigram_to_int(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")
