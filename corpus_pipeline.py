"""From raw documents to training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, root)``, where
``docs`` has the columns of ``documents`` and ``root`` holds the tables, and works
on what the step before has kept. All but the last return those columns again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake import storage
from topiclake.llm import near_duplicates, packing, queries, repeated_passages, surrogates
from topiclake.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(df: DataFrame) -> DataFrame:
    return df.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are probably unusable."""
    return queries.graded(spark, root, docs, ("text", "lang", "source", "n_chars")).where("kept").select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*COLUMNS)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    done = repeated_passages.remove_repeats(docs, whole_characters=True, carry=("lang", "source"))
    return _documents(done.withColumn("text", F.col("kept").cast("string")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    return _documents(surrogates.replace_personal_data(docs, queries.surrogate_key(spark), carry=("lang", "source")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return packing.pack(packing.token_pieces(docs, queries.ranks(spark)))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", remove_repeated_passages),
    ("personal data", replace_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again, which cuts the lineage."""
    folder = storage.new_run_folder(spark, storage.shared_root(spark), "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
