"""Five-stage pipeline that turns raw documents into a training mix.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema
and drop any extra columns. Null and empty texts pass the filters, are treated as duplicates of
each other and contribute nothing to the mix. Duplicate rows are removed in the second stage. Ids,
languages and sources are nullable, and empty input produces empty output. Every stage processes
the full text, regardless of length.

``python corpus_pipeline.py tables/ out/`` persists each stage's output and resumes if interrupted.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinproof.llm import decontamination, mixing, personal_data, simhash, toxicity
from pinproof.llm.queries import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    read_table,
    training_labels,
)
from pinproof.llm.staged_run import RunMismatchError, run_stages
from pinproof.session import build_session
from pinproof.storage.scratch import store

TABLES = ("documents", "labels", "benchmark")
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by models trained on ``labels`` in ``sf_dir``."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each group of near-duplicates."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from ``benchmark``."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. No documents are dropped."""
    model = personal_data.fit_span_model(docs)
    return _update_char_counts(
        personal_data.mask_personal_data(_with_original_length(docs), model)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its position and words ``taken``."""
    mix = mixing.plan_mix(docs, mixing.make_cyclic_weight_fn(SOURCE_WEIGHTS))
    return _update_char_counts(mix.corpus(_with_original_length(docs)))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir)).table
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help=f"folder with the Parquet tables {', '.join(TABLES)}"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; give it again to resume"
    )
    args = parser.parse_args(argv)
    try:
        results = run_stages(
            build_session(), STAGES, args.data_dir, TABLES, args.output
        )
    except RunMismatchError as error:
        raise SystemExit(f"{error}; choose a new folder") from error
    for name, result in results.items():
        print(f"{name:<26} {result.rows:>12,} rows  {args.output}/{name}")


def _with_original_length(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS, F.length("text").alias("earlier_length"))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for rows whose text length was changed by a stage."""
    new_length = F.when(F.length("text") != F.col("earlier_length"), F.length("text"))
    return docs.withColumn("n_chars", F.coalesce(new_length, "n_chars")).drop(
        "earlier_length"
    )


if __name__ == "__main__":
    main()
