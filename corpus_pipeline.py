"""Prepares a corpus for training: raw documents in, packed token sequences out.

Each stage takes the session, the documents that the stage before it kept,
and the data folder (for labels and benchmark questions).  ``run`` writes
each stage's result to the shared checkpoint folder and hands the next stage
what it reads back, so a lost executor costs one stage's tasks and not the
whole run.

Columns other than ``doc_id`` and ``text`` are passed on as they are.  A null
or empty text is kept as an empty document until repeats are removed, which
drops documents without any text.  Rows that repeat a ``doc_id`` are one
document and share its fate.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.llm.packing import pack
from logwatch.llm.repeats import without_repeats
from logwatch.llm.simhash import near_duplicate_groups
from logwatch.llm.tables import documents, stored
from logwatch.llm.templates import benchmark_leaks
from logwatch.llm.tokens import tokenizer_file
from logwatch.llm.toxicity import toxicity_scores


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids``."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def _one_row_each(docs: DataFrame) -> DataFrame:
    """One row of those that share both ``doc_id`` and text; all others as they are."""
    repeated = stored(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "pipeline_repeated_ids")
    if repeated.isEmpty():
        return docs
    same = docs["doc_id"].eqNullSafe(repeated["doc_id"])
    once = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, same, "left_anti").unionByName(once)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network does not reject."""
    scores = toxicity_scores(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, scores.filter("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, without copies of its row.

    A copy left here would count as a repeat of the document's whole text,
    and both would lose it.
    """
    return _without(_one_row_each(docs), near_duplicate_groups(docs).filter("doc_id <> component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the byte strings that occur more than once; those left without text go."""
    kept = without_repeats(docs, whole_characters=True).withColumn("text", F.col("kept").cast("string")).filter("trim(text) <> ''")
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[columns[c].alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, one row per piece with its token ids."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
