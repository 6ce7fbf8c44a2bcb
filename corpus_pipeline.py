"""Turn raw documents into tokenised training data, stage by stage.

Each stage takes the documents that the one before it kept and stores its result
in the shared folder, so a failed run costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import read_table
from orderflow.llm.byte_pair_transducer import encode_column
from orderflow.llm.contamination import drop_contaminated
from orderflow.llm.line_dedup import drop_repeated_lines
from orderflow.llm.similar_texts import drop_near_duplicates
from orderflow.llm.stored import stored
from orderflow.llm.toxicity import drop_toxic, fit, sample_labelled
from orderflow.session import run_root


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the folder's labels finds harmless."""
    return drop_toxic(docs, fit(*sample_labelled(docs, read_table(spark, sf_dir, "labels"))))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has."""
    kept = drop_repeated_lines(docs, run_root(spark, "lines"))
    return kept.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, run_root(spark, "texts"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with few or no words from the folder's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoded = encode_column(docs.select("doc_id", "lang", "source", "text"), file.read())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
