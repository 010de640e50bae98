"""A text corpus made ready for training, in five stages.

Each stage takes (spark, docs, data_dir) and gives the documents it keeps, with
the columns of ``documents``; the last gives token ids.  ``run`` applies them one
after another and writes each stage's result before the next one reads it.
A row without ``doc_id`` cannot be kept apart from others and ends in the first
stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from velocast.llm.decontamination import find_test_items
from velocast.llm.language_id import UNKNOWN, fit_languages, identify_languages
from velocast.llm.near_duplicates import near_duplicates
from velocast.llm.repeated_passages import remove_repeated_passages
from velocast.llm.tables import read_table, stored

MOST_BITS_PER_BYTE = 7.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language that the labelled documents teach.

    These are texts without a letter, null texts, and texts that cost about as
    much under the best language model as random bytes would.  Without labelled
    documents no language is known, and all documents stay.
    """
    if docs.filter("lang is not null and text is not null").isEmpty():
        return docs.filter("doc_id is not null")
    found = identify_languages(docs, fit_languages(docs))
    known = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("bits_per_byte") <= MOST_BITS_PER_BYTE))
    return docs.join(known.select("doc_id").distinct(), "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and repeated rows once."""
    kept = near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def keep_new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop documents that lose every word."""
    found = remove_repeated_passages(docs).filter("n_removed > 0").alias("found")
    joined = docs.alias("docs").join(found, F.col("docs.doc_id") == F.col("found.doc_id"), "left")
    cut = F.col("found.doc_id").isNotNull()
    columns = {c: F.col(f"docs.`{c}`") for c in docs.columns}
    columns["text"] = F.when(cut, F.col("found.kept_text")).otherwise(columns["text"])
    columns["n_chars"] = F.when(cut, F.length("found.kept_text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    left = joined.filter(~cut | (F.col("found.n_removed") < F.col("found.n_words")))
    return left.select(*[value.alias(c) for c, value in columns.items()])


def keep_without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also an edited one."""
    leaks = find_test_items(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # two steps, so that no executor holds the encoder and the decoder of a task at once
    both = decode_ids(stored(encode_texts(docs, ranks, keep_text=True), "token-ids"), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("decodes"))


STAGES = [
    ("language id", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", keep_new_passages),
    ("benchmark decontamination", keep_without_test_items),
    ("byte-level encoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
