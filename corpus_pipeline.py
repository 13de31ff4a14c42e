"""From raw documents to packed training rows, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run``
writes the result of every stage as Parquet below the shared checkpoint folder
and reads it back for the next, so a lost executor costs one stage's tasks at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import decontamination, mixing, ngram_join, packing, toxicity
from sentiflow.llm.store import documents, if_small, keeping_columns, written, written_order


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold of their language.

    Rows are judged one by one, repeated ids and rows without an id too. Null
    and empty texts score low and stay.
    """
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return keeping_columns(docs, lambda rows: toxicity.score(rows, model).where(~F.col("rejected")), "score", "rejected")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group with 80 % of their five-word shingles in common.

    Documents without words have nothing to compare and all stay.
    """
    groups = ngram_join.similar_documents(docs, width=5, percent=80)
    repeats = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near_duplicates")
    return docs.join(if_small(repeats), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.

    All rows of such a document's id go; rows without an id and those of fewer than five words stay.
    """
    return decontamination.without_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and order the documents by the curriculum of their sources.

    A null source is a source of its own. Texts without words are never taken;
    rows that agree in id, source and size are taken equally often.
    """
    return keeping_columns(docs, lambda rows: mixing.in_training_order(rows, mixing.curriculum(rows)), "position")


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents, read from files in the order of training, and pack them into rows of equal length.

    Rows sorted by ``first_number`` follow the curriculum, group by group.
    """
    return packing.pack(docs, order=written_order(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, data_dir)
