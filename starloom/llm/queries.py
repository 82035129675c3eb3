"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.batches import as_text
from starloom.llm.decontamination import find_contamination
from starloom.llm.language_id import identify_languages, train_language_model
from starloom.llm.licenses import scan_licenses
from starloom.llm.pieces import encode_pieces
from starloom.llm.secret_scan import LEARNED_KIND, RULES, learn_formats, scan_secrets
from starloom.llm.sharding import assign_shards, text_group, text_size
from starloom.llm.simhash import near_duplicate_groups
from starloom.llm.token_counts import count_tokens
from starloom.llm.vocabularies import read_word_pieces, tokenizer_file
from starloom.sources.scratch import materialize

PIECE_MODEL = "piece_bpe_32k.model"
MERGE_RANKS = "byte_bpe_50k.tiktoken"
SHARDS = 16

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE side = 'item' AND len(words) > 0
), placed AS (
    SELECT row_no, side, id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS start FROM worded
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM placed
), windows AS MATERIALIZED (
    SELECT row_no, side, id, start, width, next[:width] AS phrase
    FROM ahead JOIN widths ON start + width <= size
    WHERE side = 'document' OR width = least(size, 10)
), hits AS (
    SELECT found.row_no, item.id::VARCHAR AS item_id, unnest(range(found.start, found.start + found.width)) AS word_no
    FROM windows AS found JOIN windows AS item USING (phrase)
    WHERE found.side = 'document' AND item.side = 'item'
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    count(DISTINCT word_no) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word_no) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE side = 'document'
GROUP BY row_no, id, len(words)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by bytes, keeping identical texts together.

    The checksum lets readers verify the contents of a slot. ``grown_shard`` is null because byte-balanced sharding
    does not determine where a row would go if a shard were added.
    """
    sized_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(as_text("text")).alias("text_crc32"),
        text_group().alias("group"),
    )
    sharded_df = assign_shards(
        materialize(sized_df), SHARDS, F.col("size"), F.col("group"), F.col("doc_id")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs with 10% BPE dropout, and check that they decode to its text."""
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(PIECE_MODEL),
        verify=True,
    )
    return encoded_df.select("doc_id", "ids", "n_pieces", "round_trip")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, and all detected licenses with their lines."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "license", "dice", "licenses"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on 75% of the documents, holding out the rest."""
    is_held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per rule, a digest of those spans, and all spans including learned ones.

    A rule's span covers the full match, so an assignment's span starts at its keyword.
    """
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind_index = F.array_position(F.lit([*RULES, LEARNED_KIND]), secret["kind"])
        label = F.concat_ws(":", secret["kind"], secret["match_start"], secret["end"])
        return F.struct(
            secret["match_start"].alias("start"),
            kind_index.alias("kind_no"),
            label.alias("spelt"),
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["spelt"], ","
        )

    return scan_secrets(docs, learn_formats(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(LEARNED_KIND)).cast("long").alias("n_learned"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and compute a digest of the matched item IDs."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and the smallest ID in its component (Hamming distance <= 4)."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and tokens, using greedy matching against the SentencePiece vocabulary."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        read_word_pieces(tokenizer_file(PIECE_MODEL)),
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")
