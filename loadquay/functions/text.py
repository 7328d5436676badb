"""Column expressions for character decoding and text normalization."""

from __future__ import annotations

import codecs
import string
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ENCODING = "utf-8"

# Well-formed UTF-8 byte sequences, as defined by the Unicode Standard.
_UTF8_SEQUENCES = (
    r"[\x00-\x7F]++",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"[\xEE-\xEF][\x80-\xBF]{2}",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)


def decode_text(raw: Column, encoding: str = DEFAULT_ENCODING) -> Column:
    """Decode bytes in any encoding that Python supports, discarding invalid bytes.

    A correctly encoded U+FFFD in the input is preserved. UTF-8 and single-byte code pages use
    built-in expressions; other encodings, such as Shift JIS, use a pandas UDF on Arrow batches.
    """
    codec = codecs.lookup(encoding).name
    latin1_text = F.decode(raw.cast("binary"), "ISO-8859-1")
    if codec == "iso8859-1":
        return latin1_text
    if codec == "ascii":
        return F.regexp_replace(latin1_text, r"[\x80-\xFF]", "")
    if _is_code_page(codec):
        return F.translate(latin1_text, *_build_latin1_translation(codec))
    if codec != "utf-8":
        return _decode_with_udf(raw.cast("binary"), codec)
    text = raw.cast("string")
    repair_pattern = rf"({'|'.join(_UTF8_SEQUENCES)})|[\x80-\xFF]"
    valid_sequences = F.regexp_replace(latin1_text, repair_pattern, "$1")
    repaired = F.encode(valid_sequences, "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def decode_with_fallback(raw: Column, fallback: str) -> Column:
    """Decode the entire value as UTF-8 if valid, otherwise with the ``fallback`` encoding.

    ``fallback`` must be a single-byte code page. Returns a struct of ``used_encoding``, ``text``
    and ``discarded_bytes``, the number of bytes undefined in the fallback encoding. Null input is
    treated as empty.
    """
    if not _is_code_page(fallback):
        raise ValueError(f"{fallback!r} is not a code page with one byte per character")
    raw = F.coalesce(raw.cast("binary"), F.lit(b""))

    def build_result(encoding: str, text: Column, discarded_bytes: Column) -> Column:
        used_encoding = F.lit(encoding).alias("used_encoding")
        return F.struct(
            used_encoding, text.alias("text"), discarded_bytes.alias("discarded_bytes")
        )

    utf8_text = raw.cast("string")
    fallback_text = decode_text(raw, fallback)
    return F.when(
        F.is_valid_utf8(utf8_text), build_result("UTF-8", utf8_text, F.lit(0))
    ).otherwise(
        build_result(fallback, fallback_text, F.length(raw) - F.length(fallback_text))
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normal_form(name: Column) -> Column:
    """Normalize a name to lowercase Unicode NFC, collapsing and trimming spaces."""
    return F.trim(
        F.regexp_replace(_normalize_and_lowercase(name, "NFC"), r"[ \t\xA0]+", " ")
    )


def skeleton(name: Column) -> Column:
    """Lowercase a name and strip accents and non-alphanumeric characters."""
    return F.regexp_replace(
        _normalize_and_lowercase(name, "NFKD"), r"[^\p{L}\p{N}]+", ""
    )


def _is_code_page(encoding: str) -> bool:
    codec = codecs.lookup(encoding)
    module = sys.modules[codec.incrementaldecoder.__module__]
    return codec.name in ("ascii", "iso8859-1") or hasattr(module, "decoding_table")


def _build_latin1_translation(codec: str) -> tuple[str, str]:
    """Build the ``translate`` arguments, listing undefined bytes last so they are deleted."""
    char_map = {chr(byte): bytes([byte]).decode(codec, "ignore") for byte in range(256)}
    remapped = sorted(
        (c for c in char_map if char_map[c] != c), key=lambda c: not char_map[c]
    )
    return "".join(remapped), "".join(map(char_map.get, remapped))


def _decode_with_udf(raw: Column, codec: str) -> Column:
    @F.pandas_udf("string")
    def decode_udf(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: value.decode(codec, "ignore"), na_action="ignore"
        )

    return decode_udf(raw)


def _normalize_and_lowercase(text: Column, form: str) -> Column:
    # Spark has no built-in Unicode normalization. The UDF is nested so it is serialized by value.
    @F.pandas_udf("string")
    def normalize_udf(texts: pd.Series) -> pd.Series:
        return texts.str.normalize(form).str.lower()

    return normalize_udf(text)
