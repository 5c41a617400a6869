"""Each operator over its whole table, as jobs of ``(spark, tables)``, the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import filter_audit, language_model, line_quality, mixing, packing, pieces, quality_rules, simhash, token_files, toxicity, warc
from tillroll.llm.samples import fold
from tillroll.llm.tokens import default_tokenizer
from tillroll.sources.storage import run_folder, table_path


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is to a masked language model trained on all documents."""
    return language_model.score_documents(_read(spark, tables, "documents"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The place of each document in a mixture that gives small sources more than their natural share."""
    docs = _read(spark, tables, "documents")
    return mixing.mix(docs.select("doc_id", "source", "text"), mixing.target_weights(docs)).drop("text")


def line_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of each document from its lines; one fold of the labels is held out."""
    docs, held_out = _read(spark, tables, "documents"), fold("doc_id", 5) == 0
    model = line_quality.train(docs, _read(spark, tables, "labels"), ~held_out)
    scores = line_quality.score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= line_quality.MIN_SCORE).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document by its nearest labelled examples; one fold of the labels is held out."""
    docs, held_out = _read(spark, tables, "documents"), fold("doc_id", 4) == 2
    model = toxicity.train(docs, _read(spark, tables, "labels"), ~held_out)
    scores = toxicity.score_toxicity(docs, model)
    predicted = (F.col("score") >= toxicity.MIN_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted, "evidence")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    docs = _read(spark, tables, "documents")
    return quality_rules.apply_rules(docs, quality_rules.train(docs, _read(spark, tables, "labels")))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where the pieces of each document lie in training sequences, with a checksum of their ids."""
    pieces = packing.pack_documents(_read(spark, tables, "documents"), default_tokenizer(), with_ids=False)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of each document."""
    found = simhash.near_duplicates(_read(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The index of web archives that hold all pages."""
    return warc.archive_pages(_read(spark, tables, "pages"), run_folder(spark, "archives"))


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, as read back from token-id files."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(_read(spark, tables, "documents"), folder, default_tokenizer())
    rows = token_files.read_token_files(spark, folder).select(
        "doc_id", "shard", "start_in_shard", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    return rows.join(token_files.shard_starts(spark, folder), "shard").select("doc_id", start, "n_tokens", "ids_crc32")


def encoded_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Number and checksum of each document's piece ids, and a checksum of the text decoded from them."""
    found = pieces.encode_documents(_read(spark, tables, "documents"), pieces.default_pieces())
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove in each of their orders, by language."""
    return filter_audit.audit_filters(filter_audit.failed_filters(_read(spark, tables, "documents")), _read(spark, tables, "labels"))
