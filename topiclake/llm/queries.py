"""Named analyses of a documents table, each ``(spark, root) -> DataFrame``.

``root`` holds ``documents``, ``labels``, ``embeddings`` and ``benchmark`` as Parquet. Tokenizer
files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake import storage
from topiclake.llm import byte_pairs, language_model, near_duplicates, neighbours, packing, quality, ranked_search, repeated_passages, sharding, surrogates, toxicity
from topiclake.sources.tables import read_table

#: A document needs this probability of at least the middle grade to be kept.
KEEP_QUALITY = 0.5
SHARDS = 16


def ranks(spark: SparkSession) -> dict[bytes, int]:
    return byte_pairs.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that decides which surrogates stand for which entities.

    It comes from the environment variable ``SURROGATE_KEY``. Without it a random key is
    made once and kept in the session's shared folder, which only the jobs may read.
    """
    if key := os.environ.get("SURROGATE_KEY"):
        return key
    path = f"{storage.shared_root(spark)}/topiclake/surrogate-key"
    if not storage.exists(spark, path):
        storage.write_text(spark, path, secrets.token_hex(32))
    return storage.read_text(spark, path)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a PPM model learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.score_documents(read_table(spark, root, "documents"), held_out)


def toxicity_categories(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is unusable, then that it is toxic given that, and whether it is toxic."""
    documents = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", (1 - F.col("quality")).alias("unusable"), "toxic").dropna()
    # Only the labelled rows that the fit will take are joined with their texts.
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.SAMPLE_ROWS)
    labelled = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    chain = toxicity.fit_chain(labelled, ["unusable", "toxic"])
    return toxicity.toxicity(documents, chain).withColumn("is_toxic", F.col("toxic") >= 0.5)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.pack(packing.token_pieces(read_table(spark, root, "documents"), ranks(spark)))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text to token ids and decode them again; digests of both."""
    table = ranks(spark)
    done = byte_pairs.decode(byte_pairs.encode(read_table(spark, root, "documents"), table), table)
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every 20th vector."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def graded(spark: SparkSession, root: str, documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Grades of ``documents`` by a model fitted on the labelled ones: 0 unusable, 1 usable but toxic, 2 good."""
    labels = read_table(spark, root, "labels").select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade")).dropna()
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.SAMPLE_ROWS)
    grader = quality.fit_grader(documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    return quality.grade_documents(documents, grader, carry).withColumn("kept", F.col("tails")[0] >= KEEP_QUALITY)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade and tail probabilities of every document, and whether it is good enough to keep."""
    return graded(spark, root, read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, similarity=0.85)


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one has."""
    done = repeated_passages.remove_repeats(read_table(spark, root, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    return surrogates.replace_personal_data(read_table(spark, root, "documents"), surrogate_key(spark))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that score highest on the terms of each benchmark item."""
    return ranked_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, each of similar source, language and length."""
    placed = sharding.shard_documents(read_table(spark, root, "documents"), ["source", "lang", "n_chars"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
