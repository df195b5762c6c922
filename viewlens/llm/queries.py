"""The corpus jobs over a folder of tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import decontamination, exact_dedup, line_dedup, near_dedup, packing, page_text, quotations, sharding, token_alignment, toxicity, web_archive
from viewlens.llm import personal_data as pii
from viewlens.session import new_run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents")).drop("text_hash")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens in training sequences of at most 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(table(spark, tables_dir, "documents"), f"{folder}/word_bpe_49k.json")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies."""
    found = near_dedup.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 40 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_by_bytes(table(spark, tables_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    found = pii.personal_data(table(spark, tables_dir, "documents")).select("doc_id", "spans")
    place = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    of_kind = lambda kind: F.filter("spans", lambda x: x["kind"] == kind)
    base = F.filter("spans", lambda x: x["kind"].isin(*pii.BASE_KINDS))
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids is held out: their labels are not learned from."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    grammar = toxicity.fit_grammar(docs, labels.filter(~held_out))
    return toxicity.toxicity(docs, grammar).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    found = decontamination.benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.drop("text_hash")


def linked_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat messages without quotations, in threads of replies."""
    return quotations.linked_conversations(table(spark, tables_dir, "conversations"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_texts(table(spark, tables_dir, "pages"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as read back from the WARC archives written of them."""
    folder = new_run_dir(spark, "archives")
    return web_archive.archive_round_trip(spark, table(spark, tables_dir, "pages"), folder).drop("payload")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, those it loses because another document keeps them, and a digest of what stays."""
    found = line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_alignment_scores(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = table(spark, tables_dir, "documents")
    return token_alignment.token_alignment(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
