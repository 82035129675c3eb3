"""Convert raw documents to token IDs: language filtering, near-deduplication, decontamination, redaction, encoding.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last preserve
the input columns. To run as a job: ``spark-submit corpus_pipeline.py DATA_DIR DESTINATION``.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.batches import unpack_struct
from starloom.llm.decontamination import find_contamination
from starloom.llm.language_id import identify_languages, train_language_model
from starloom.llm.pieces import encode_pieces
from starloom.llm.queries import PIECE_MODEL, read_table
from starloom.llm.secret_scan import learn_formats, scan_secrets
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.vocabularies import tokenizer_file
from starloom.session import open_session
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.warehouse import open_warehouse

# Below 0.5 so that a document split evenly between two known languages passes the filter.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or do not confidently match a labelled language.

    If no rows are labelled, languages cannot be identified, so every document containing a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_pack_rows(docs), model)
    return scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        unpack_struct("row", docs.columns)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the row with the smallest ID per group."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since the text around a quoted question often leaks its answer.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    contamination_df = find_contamination(
        _pack_rows(docs), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.where("n_hit = 0").select(
        unpack_struct("row", docs.columns)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    scanned_df = scan_secrets(_pack_rows(docs), learn_formats(docs))
    n_chars = F.when(F.size("secrets") > 0, F.length("redacted_text")).otherwise(
        F.col("row.n_chars")
    )
    redacted_row = (
        F.col("row")
        .withField("text", F.col("redacted_text"))
        .withField("n_chars", n_chars)
    )
    return scanned_df.select(redacted_row.alias("row")).select(
        unpack_struct("row", docs.columns)
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``ids`` and ``n_pieces``, using merge dropout. Null text gives null IDs."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def run_and_publish(
    spark: SparkSession, data_dir: str, destination: str
) -> dict[str, int]:
    """Like `run`, but publish each stage's output as a warehouse table and return row counts by stage name.

    Stages already in the destination are skipped, so an interrupted job resumes after its last completed stage.
    Different input documents therefore require a different destination.
    """
    warehouse = open_warehouse(spark, destination)
    docs = read_table(spark, data_dir, "documents")
    row_counts = {}
    for name, stage in STAGES:
        if warehouse.snapshot().get(name) is None:
            with scratch_scope(spark), warehouse.change() as transaction:
                transaction.replace(name, stage(spark, docs, data_dir))
        docs = warehouse.snapshot()[name]
        row_counts[name] = docs.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data directory, publish each stage's output and print its document count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "destination", help="a new folder, or that of a run which stopped"
    )
    args = parser.parse_args(argv)
    print(json.dumps(run_and_publish(open_session(), args.data_dir, args.destination)))


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct alongside ``text``, so operator output cannot overwrite them."""
    return docs.select(F.struct("*").alias("row"), "text")


if __name__ == "__main__":
    main()
