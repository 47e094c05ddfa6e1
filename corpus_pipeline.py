"""Clean a corpus and cut it into subword pieces, stage by stage.

Every stage takes (spark, docs, tables_dir) and works on all rows the stage before it
kept. All but the last return the columns of the documents table; `run` writes each
result to the shared work folder and reads it back, so that a lost executor costs at
most one stage. `tables_dir` holds the tables documents, labels and benchmark.

In every stage, rows that share an id count as one document and stay or go together,
except that the classifier and line dedup judge each row's own text. Rows without an id are
classified and segmented, and not compared with others. Null and empty texts are scored
like any other by the classifier; where they stay, the later stages keep them. Further
columns pass unchanged, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import near_lines, passage_attention, segment_sampling, simhash, template_leaks
from tidelog.session import checkpoint_table


def _new_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores behind it if a column has it already."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at its threshold or above."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    score = _new_name(docs, "score")
    scored = passage_attention.score_quality(docs, labels, score=score)
    return scored.where(F.col(score) >= passage_attention.THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines of earlier ones; those with no other words go."""
    removed = _new_name(docs, "n_removed")
    left = near_lines.drop_repeated_lines(docs, removed=removed).where(
        (F.col(removed) == 0) | F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id."""
    copies = simhash.near_duplicates(docs).where("doc_id > component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    leaks = template_leaks.template_leaks(docs, items).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def sample_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Random segmentations of every document into subword pieces, and the text decoded from each."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segment_sampling.sample_segmentations(docs, model, decoded="text")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", sample_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, tables_dir), spark, name.lower().replace(" ", "-"))
    return docs
