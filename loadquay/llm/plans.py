"""Run each corpus operator on a full table in a data directory, with production parameters."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadquay.llm.chunked_bpe import decode_ids, encode_documents
from loadquay.llm.jaccard_join import find_jaccard_components
from loadquay.llm.language_model import fit_language_model, score_documents
from loadquay.llm.neighbour_descent import deduplicate_embeddings
from loadquay.llm.packing import pack_documents
from loadquay.llm.pseudonyms import pseudonymize
from loadquay.llm.secret_scan import BASE_RULES, scan_secrets
from loadquay.llm.tables import read_corpus
from loadquay.llm.toxicity import fit_toxicity, score_toxicity
from loadquay.llm.vocabularies import ByteVocabulary, WordVocabulary, get_tokenizer_path

logger = logging.getLogger(__name__)

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.5
# Session config key. Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_SECRET_CONFIG_KEY = "spark.loadquay.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "public key for trial runs"


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with format-preserving pseudonyms."""
    pseudonymized = pseudonymize(read_corpus(spark, data_dir), get_pseudonym_key(spark))
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("pii_spans").cast("long").alias("n_replaced"),
        _format_spans(F.col("pii_spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_jaccard_components(read_corpus(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with cosine similarity >= 0.95 and mark each cluster's lowest id as kept."""
    return deduplicate_embeddings(read_corpus(spark, data_dir, "embeddings"))


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through byte-level BPE and hash the token ids and decoded text."""
    vocabulary = ByteVocabulary(get_tokenizer_path(BYTE_TOKENIZER))
    return encode_documents(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids("ids", vocabulary), 256).alias("decoded_sha256"),
        "shared_bytes",
    )


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model trained on six of seven folds."""
    docs = read_corpus(spark, data_dir)
    is_held_out = _is_in_fold(2, of=7)
    model = fit_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def scan_documents_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets, with a hash of the spans the base rules match."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity classifier trained on four of five label folds."""
    docs = read_corpus(spark, data_dir)
    is_held_out = _is_in_fold(0, of=5)
    model = fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into segments that pack into sequences of 2,048 tokens."""
    return pack_with_checksums(read_corpus(spark, data_dir)).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents with the word tokenizer and add a checksum of each segment's token ids."""
    vocabulary = WordVocabulary(get_tokenizer_path(WORD_TOKENIZER))
    return pack_documents(docs, vocabulary, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and fall back to an insecure default."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONFIG_KEY, None)
    if not key:
        logger.warning(
            "%s is not set, so anyone can restore the pseudonyms",
            PSEUDONYM_SECRET_CONFIG_KEY,
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
