"""Clean, tokenize and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/work corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the
document schema. Handling of null or empty text, duplicate rows and empty tables is defined by each stage's operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import language, minhash, packing, queries, secret_scan, toxicity
from clicktide.session import ScratchSpace, build_session, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    labels = queries.read_table(spark, sf_dir, "labels").filter(
        ~queries.is_toxicity_holdout()
    )
    scored = toxicity.score_toxicity(
        _wrap_document(docs), toxicity.train_toxicity(docs, labels)
    )
    return scored.filter(F.col("score") < queries.TOXIC_SCORE).select("document.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is ambiguous, including those with no letters.

    If there are no language labels to train on, keep every document that contains a letter.
    """
    model = language.train_language_model(docs.filter(~queries.is_language_holdout()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(language.LETTER))
    return (
        language.identify_language(_wrap_document(docs), model)
        .filter("NOT ambiguous")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return minhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the modified documents."""
    redacted = secret_scan.redact_secrets(
        _wrap_document(docs), secret_scan.common_identifiers(docs)
    )
    document = F.col("document").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return redacted.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its ``token_ids``, a position in a 1,024-token sequence."""
    return packing.pack_chunks(queries.document_chunks(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name, superseding=docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _wrap_document(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a ``document`` struct, so operators cannot overwrite its columns."""
    return docs.select(F.struct("*").alias("document"), "text")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean, tokenize and pack a corpus.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the training sequences")
    arguments = parser.parse_args()
    pieces = run(build_session("corpus pipeline"), arguments.data_dir)
    packing.assemble_sequences(pieces).write.parquet(arguments.output)
