"""Preprocess raw documents into packed training sequences.

The pipeline filters out toxic documents, removes near duplicates, pseudonymizes personal data,
then tokenizes and packs the text. Each stage is materialized as Parquet in the shared scratch
directory and read back by the next stage.

    spark-submit corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadquay.llm.jaccard_join import find_jaccard_components
from loadquay.llm.plans import (
    TOXICITY_THRESHOLD,
    pack_with_checksums,
    get_pseudonym_key,
)
from loadquay.llm.pseudonyms import pseudonymize
from loadquay.llm.tables import read_corpus
from loadquay.llm.toxicity import fit_toxicity, score_toxicity
from loadquay.scratch import Workspace
from loadquay.session import build_session

# Stages drop all other columns. Nulls in these columns pass through unless documented otherwise.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic rows using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are scored too, and duplicate rows are either all kept or all dropped.
    """
    model = fit_toxicity(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each near-duplicate cluster.

    Texts with no words are not clustered and are kept. Rows sharing an ID are deduplicated by
    keeping the text that sorts last. Rows with a null ID cannot represent a cluster and are dropped.
    """
    representatives_df = find_jaccard_components(docs).filter("doc_id = component_id")
    doc_id_window = Window.partitionBy("doc_id").orderBy(
        *map(F.desc, DOCUMENT_COLUMNS[1:])
    )
    return (
        docs.select(*DOCUMENT_COLUMNS)
        .join(representatives_df, "doc_id", "semi")
        .withColumn("place", F.row_number().over(doc_id_window))
        .filter("place = 1")
        .drop("place")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal data in each document, preserving text length and nulls."""
    return pseudonymize(docs, get_pseudonym_key(spark)).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into fixed-length sequences. Null or empty text yields only an end token."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty corpus yields an empty result."""
    docs = read_corpus(spark, sf_dir)
    previous_outputs = []
    with Workspace(spark) as workspace:
        for _, stage in STAGES:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return workspace.result(docs)


def main() -> None:
    """Run the pipeline from the command line and write the packed segments as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
