"""The text operators applied to the tables of a folder, with production settings.

Each job reads whole tables and takes ``(spark, root)``; ``root`` holds ``documents.parquet``
and, for some jobs, ``labels.parquet`` or ``benchmark.parquet``. Tokenizer files are looked up in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import (document_fingerprints, exact_dedup, line_dedup, quality_classifier, quality_rules, reverse_search,
                         sentence_pieces, simhash_near_dedup, source_mix, substring_dedup, token_shards)
from paylens.session import run_folder

# Documents with a lower score are rejected.
KEEP_FROM = 0.3


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_scorer(spark: SparkSession, docs: DataFrame, root: str):
    """A scorer learnt from the labelled documents that are not held out."""
    labels = (spark.read.parquet(f"{root}/labels.parquet").filter(~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").alias("label")))
    return quality_classifier.scorer(spark, quality_classifier.train(docs, labels))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat a passage of 20 words from an earlier place."""
    return substring_dedup.remove_repeats(_documents(spark, root), length=20, with_text=False)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document that repeat an earlier line, up to two edits apart."""
    return line_dedup.line_report(_documents(spark, root))


def fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, compared with an edited text and the next document."""
    prints = document_fingerprints.edit_fingerprints(_documents(spark, root))
    return prints.join(document_fingerprints.close_fingerprints(prints), "fingerprint").select(*prints.columns, "n_close")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, with labels of a fifth of them held out."""
    docs = _documents(spark, root)
    score = quality_scorer(spark, docs, root)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into binary segments and report each document from them."""
    path = run_folder(spark, "token-shards")
    token_shards.write_token_shards(_documents(spark, root), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_shards.read_token_shards(spark, path)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each document, checked by decoding them."""
    return sentence_pieces.encode_documents(_documents(spark, root), _tokenizer("piece_bpe_32k.model"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for each document."""
    ledger = quality_rules.rule_ledger(_documents(spark, root))
    return ledger.select("doc_id", *quality_rules.MEASURES, (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
                         quality_rules.passes(quality_rules.CURRENT).alias("kept"), "failures")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return source_mix.mix(_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "passes", "rest")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return simhash_near_dedup.near_duplicates(_documents(spark, root), shingle=3, distance=3)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return reverse_search.search(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), k=10)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of texts that are equal but for white space, and the one that stays."""
    return exact_dedup.exact_duplicates(_documents(spark, root))
