"""Text features for the topic classifier, as DataFrame operators.

Training examples are one row per (post, tag), so a post with ``k`` tags is
``k`` examples with the same text. Rather than tokenising and counting the
same text ``k`` times, these operators work on one *document* per post that
carries its example count ``k`` (column ``n_rows``) and weight every total by
it. The results equal the per-example definitions:

* a term's total count is the sum over examples of its occurrences;
* a term's document frequency is the number of examples containing it (so a
  post with five tags alone meets a minimum document frequency of five);
* ``N`` is the number of examples.

The vocabulary is chosen with an explicit order (count descending, then term)
instead of ``CountVectorizer.fit``, whose tie-breaking changes with
partitioning; the fitted ``CountVectorizerModel`` is then built from it.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover, StringIndexerModel, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclake import storage
from topiclake.sources.lake import checkpoint_table

VOCAB_SIZE = 1 << 16
MIN_DOC_FREQ = 5
STOPWORD_LOCALE = "en_US"


def tokenizer(input_col: str = "text", output_col: str = "tokens") -> Tokenizer:
    """Lower-case and split at every white-space character (trailing empties dropped)."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stopword_remover(input_col: str = "tokens", output_col: str = "filtered") -> StopWordsRemover:
    """Drop the 181 default English stop words, ignoring case, keeping order and repeats.

    The locale is fixed so that case folding does not depend on each
    executor's default locale.
    """
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, locale=STOPWORD_LOCALE)


def add_terms(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens`` and ``filtered`` (stop words removed) to documents."""
    return stopword_remover().transform(tokenizer(text_col).transform(docs))


def term_rows(docs: DataFrame, *keep, terms_col: str = "filtered") -> DataFrame:
    """One row per term occurrence of each document: ``term`` plus ``keep``.

    Uses an outer explode followed by a null check on the generated column,
    which is the same as an inner explode for token arrays (they hold no
    nulls). An inner explode would make the optimiser add a ``size(terms) > 0``
    filter below the projection that computes the terms, running the
    tokenizer and stop-word remover twice per document.
    """
    return docs.select(F.explode_outer(terms_col).alias("term"), *keep).where(F.col("term").isNotNull())


def term_statistics(docs: DataFrame, weight_col: str = "n_rows", terms_col: str = "filtered") -> DataFrame:
    """``term, count, df``: occurrences of each term and examples that contain it, in one aggregate.

    Documents are read twice, once for every occurrence and once for each
    distinct term, so they should hold written or cached terms.
    """
    weight, none = F.col(weight_col).cast("long"), F.lit(0).cast("long")
    occurrences = docs.select(F.explode_outer(terms_col).alias("term"), weight.alias("count"), none.alias("df"))
    distinct = docs.select(F.explode_outer(F.array_distinct(terms_col)).alias("term"), none.alias("count"), weight.alias("df"))
    rows = occurrences.unionAll(distinct).where(F.col("term").isNotNull())
    return rows.groupBy("term").agg(F.sum("count").alias("count"), F.sum("df").alias("df"))


def vocabulary(
    docs: DataFrame, size: int = VOCAB_SIZE, weight_col: str = "n_rows", terms_col: str = "filtered"
) -> DataFrame:
    """``term, idx, count, df``: the ``size`` terms with the highest total count.

    Ties are broken by term (code-point order); ``idx`` numbers the kept terms
    from 0 in that order. The empty string is a term like any other. The term
    statistics are written once; the lowest count that can be kept is found from
    the number of terms per count, so the final sort meets few other terms.
    """
    spark = docs.sparkSession
    path = storage.new_run_folder(spark, storage.shared_root(spark), "terms")
    stats = checkpoint_table(term_statistics(docs, weight_col, terms_col), path, persist=False)
    running = F.sum("terms").over(Window.orderBy(F.desc("count")))
    per_count = stats.groupBy("count").agg(F.count(F.lit(1)).alias("terms")).withColumn("before", running - F.col("terms"))
    lowest = per_count.where(F.col("before") < size).agg(F.min("count")).first()[0] or 0
    order = [F.col("count").desc(), F.col("term").asc()]
    top = stats.where(F.col("count") >= lowest).orderBy(*order).limit(size)
    idx = (F.row_number().over(Window.orderBy(*order)) - 1).cast("int")
    return top.select("term", idx.alias("idx"), "count", "df")


def idf_weights(docs: DataFrame, vocab: DataFrame, min_doc_freq: int = MIN_DOC_FREQ, weight_col: str = "n_rows") -> DataFrame:
    """``term, df, weight`` per term of a :func:`vocabulary` of ``docs``.

    ``weight = ln((N + 1) / (df + 1))`` over ``N`` examples, or 0 when ``df`` is
    below ``min_doc_freq`` (the same rule as MLlib's ``IDF``).
    """
    n = docs.agg(F.sum(F.col(weight_col).cast("long"))).first()[0] or 0
    weight = F.when(
        F.col("df") >= min_doc_freq, F.log(F.lit(float(n + 1)) / (F.col("df") + 1).cast("double"))
    ).otherwise(F.lit(0.0))
    return vocab.select("term", "df", weight.alias("weight"))


def document_term_counts(docs: DataFrame, vocab: DataFrame, terms_col: str = "filtered") -> DataFrame:
    """``id, term, count``: occurrences of vocabulary terms in each document.

    Terms outside the vocabulary are ignored. The vocabulary is at most
    ``VOCAB_SIZE`` rows, a proven bound, so it is broadcast.
    """
    terms = F.broadcast(vocab.select("term"))
    return (
        term_rows(docs, "id", terms_col=terms_col)
        .join(terms, "term", "left_semi")
        .groupBy("id", "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def label_counts(rows: DataFrame, tag_col: str = "tag") -> DataFrame:
    """``tag, label, count``: tags numbered from 0 by count descending, ties by tag."""
    order = [F.col("count").desc(), F.col("tag").asc()]
    counts = rows.groupBy(F.col(tag_col).alias("tag")).agg(F.count(F.lit(1)).alias("count"))
    label = (F.row_number().over(Window.orderBy(*order)) - 1).cast("double")
    return counts.select("tag", label.alias("label"), "count")


def count_vectorizer(terms: list[str], input_col: str = "filtered", output_col: str = "tf") -> CountVectorizerModel:
    """A fitted ``CountVectorizerModel`` for an explicit vocabulary list."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)


def label_indexer(labels: list[str], input_col: str = "tag", output_col: str = "label") -> StringIndexerModel:
    """A ``StringIndexerModel`` for an explicit label order.

    Tags it does not know get the extra label ``len(labels)`` instead of
    failing, so held-out rows with unseen tags are evaluated as misses.
    """
    return StringIndexerModel.from_labels(labels, inputCol=input_col, outputCol=output_col, handleInvalid="keep")


def idf_value(n: int, df: int, min_doc_freq: int = MIN_DOC_FREQ) -> float:
    """The IDF weight rule for one term, for tests and documentation."""
    return math.log((n + 1) / (df + 1)) if df >= min_doc_freq else 0.0
