"""Named analyses over a folder of forum tables, each ``(spark, root) -> DataFrame``.

``root`` holds ``posts.parquet``, ``post_types.parquet`` and ``users.parquet``.
Outputs that an analysis must write (lake copies, exports, models, reports)
go below the session's shared folder (see :mod:`topiclake.storage`), in a
sub-folder keyed by ``root`` so different inputs never share outputs.

Analyses that need the topic model use the model served from that folder's
model store; when none has been published yet they train and publish one
first with the production settings.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclake import schemas, storage
from topiclake.functions.text import clean_body, distinct_tag_names, model_text, parse_tags, strip_html
from topiclake.operators import features as feat
from topiclake.operators import activity, history, links, metrics, quality, routing, sketches
from topiclake.operators.joins import bounded_broadcast
from topiclake.operators.model import ModelStore, TopicModel, TrainParams
from topiclake.operators.posts import (
    attach_type,
    conform,
    current_versions,
    distinct_rows,
    of_type,
)
from topiclake.operators.tags import tag_counts as count_tags
from topiclake.operators.tags import tag_pairs, tag_rows, top_ranked
from topiclake.plans import jobs, training
from topiclake.plans.jobs import LakeLayout
from topiclake.sources.lake import checkpoint_table, publish_single_csv
from topiclake.sources.tables import read_table


# Inputs and shared state ----------------------------------------------------------


def posts_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def post_types_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_types")


def users_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users")


def layout(spark: SparkSession, root: str) -> LakeLayout:
    return LakeLayout(storage.work_path(spark, root))


def posts_source(root: str) -> str:
    """Where the delivered post files of ``root`` are."""
    return f"{root.rstrip('/')}/posts.parquet"


def documents(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return training.question_documents(posts_table(spark, root), post_types_table(spark, root), strict)


def served_model(spark: SparkSession, root: str, params: TrainParams | None = None) -> TopicModel:
    """The published model for ``root``; trains and publishes one if there is none."""
    store = ModelStore(spark, layout(spark, root).models)
    if store.has_model():
        return store.load()
    model, _ = training.train(documents(spark, root), params, store)
    return store.load() if store.has_model() else model


def train_documents_with_terms(spark: SparkSession, root: str) -> DataFrame:
    docs = documents(spark, root).where(F.col("split") == "train").withColumn("n_rows", F.size("tags"))
    return feat.add_terms(docs)


def written_train_terms(spark: SparkSession, root: str) -> DataFrame:
    """The same without texts, written and read again, so that several passes clean every text once."""
    docs = train_documents_with_terms(spark, root).select("id", "tags", "n_rows", "filtered")
    path = storage.new_run_folder(spark, layout(spark, root).path("checkpoints"), "train-terms")
    return checkpoint_table(docs, path, persist=False)


def all_documents_with_terms(spark: SparkSession, root: str) -> DataFrame:
    return feat.add_terms(documents(spark, root).withColumn("n_rows", F.size("tags")))


def current_question_rows(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return of_type(current_versions(posts_table(spark, root), columns), post_types_table(spark, root))


# Post versions and quality ---------------------------------------------------------


def current_posts(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every post, written to the lake and read back."""
    path = layout(spark, root).path("lake", "current_posts")
    current = current_versions(posts_table(spark, root))
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def post_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a post that was current at some time, with its time span; written to the lake."""
    path = layout(spark, root).path("lake", "post_history")
    return checkpoint_table(history.post_history(posts_table(spark, root)), path, persist=False)


def broken_post_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of current posts to no post or user, or to another question's answer."""
    return links.broken_links(posts_table(spark, root), users_table(spark, root))


def dedupe_posts(spark: SparkSession, root: str) -> DataFrame:
    """Delivered post rows with exact repeats removed; all versions kept."""
    return distinct_rows(posts_table(spark, root))


def validate_posts(spark: SparkSession, root: str) -> DataFrame:
    """Check each distinct delivered row; write valid rows and a quarantine with reasons.

    One pass writes the checked rows partitioned by ``valid``: the
    ``valid=true`` folder is the clean lake table, ``valid=false`` the
    quarantine (with its ``reasons``).
    """
    path = layout(spark, root).path("lake", "validated_posts")
    checked = quality.check_rows(distinct_rows(posts_table(spark, root)), post_types_table(spark, root))
    checked.write.mode("overwrite").partitionBy("valid").parquet(path)
    back = spark.read.parquet(path)
    return back.select("id", "landed_at", "reasons", F.col("valid").cast("boolean").alias("valid"))


def landing_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC landing day: rows, rows more than a week late, largest lag."""
    return quality.landing_lateness(posts_table(spark, root))


def daily_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: rows, repeats, and ids new to or seen before the file."""
    return quality.delivery_summary(posts_table(spark, root))


def posts_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Current posts and null bodies per post type, unknown and missing types included."""
    flagged = posts_table(spark, root).select(
        "id", "PostTypeId", "LastEditDate", "landed_at", F.col("Body").isNull().alias("null_body")
    )
    current = current_versions(flagged, ["PostTypeId", "null_body", "LastEditDate", "landed_at"])
    types = post_types_table(spark, root).select(F.col("id").alias("_tid"), "Type")
    joined = current.join(bounded_broadcast(types), current["PostTypeId"] == F.col("_tid"), "left")
    return joined.groupBy("PostTypeId", "Type").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("null_body"), 1)).alias("null_bodies"),
    )


def conform_posts_types(spark: SparkSession, root: str) -> DataFrame:
    """Posts converted to the source's declared types (32-bit ids; overflow to null)."""
    return conform(posts_table(spark, root), schemas.POSTS_DECLARED)


# Row-level text operators -----------------------------------------------------------


def _distinct_versions(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return posts_table(spark, root).select("id", "landed_at", *cols).dropDuplicates()


def question_posts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct delivered rows of questions with the type name attached."""
    typed = attach_type(posts_table(spark, root), post_types_table(spark, root))
    return distinct_rows(typed.where(F.col("Type") == F.lit("Question")))


def strip_html_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Bodies with one-line HTML tags deleted, per distinct delivered row."""
    return _distinct_versions(spark, root, "Body").select("id", "landed_at", strip_html("Body").alias("body"))


def parse_tag_lists(spark: SparkSession, root: str) -> DataFrame:
    """Packed Tags split into lists, per distinct delivered row."""
    return _distinct_versions(spark, root, "Tags").select("id", "landed_at", parse_tags("Tags").alias("tags"))


def clean_post_text(spark: SparkSession, root: str) -> DataFrame:
    """Bodies normalised to the classifier's lower-case word text."""
    return _distinct_versions(spark, root, "Body").select("id", "landed_at", clean_body("Body").alias("text"))


def clean_post_text_strict(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`clean_post_text` but keeping ASCII letters only."""
    return _distinct_versions(spark, root, "Body").select(
        "id", "landed_at", clean_body("Body", strict=True).alias("text")
    )


def _question_texts(spark: SparkSession, root: str) -> DataFrame:
    questions = training.questions_with_body(posts_table(spark, root), post_types_table(spark, root))
    return questions.select("id", model_text("Body").alias("text"))


def tokenize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each current question's cleaned text."""
    return feat.tokenizer().transform(_question_texts(spark, root)).select("id", "tokens")


def filtered_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each current question with English stop words removed."""
    return feat.add_terms(_question_texts(spark, root)).select("id", "filtered")


# Tags ---------------------------------------------------------------------------------

TAG_COLUMNS = ["PostTypeId", "Tags", "LastEditDate", "landed_at"]


def question_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per current question and tag-list position."""
    return tag_rows(current_question_rows(spark, root, TAG_COLUMNS))


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current questions per tag."""
    return count_tags(current_question_rows(spark, root, TAG_COLUMNS))


def top_tags(spark: SparkSession, root: str) -> DataFrame:
    """The five tags on the most current questions."""
    return top_ranked(tag_counts(spark, root), 5, [F.col("questions").desc(), F.col("tag").asc()])


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Current questions per unordered pair of tags found together."""
    return tag_pairs(current_question_rows(spark, root, TAG_COLUMNS))


def user_tag_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per author and tag: current questions asked and answers given."""
    return activity.user_tag_activity(posts_table(spark, root), post_types_table(spark, root))


def answer_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: accepted answers found, answered within a week, mean, median and max days."""
    return activity.answer_latency(posts_table(spark, root), post_types_table(spark, root))


def unanswered_questions(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and creation week: current questions, and those with no answer present."""
    return activity.unanswered_questions(posts_table(spark, root), post_types_table(spark, root))


def route_questions(spark: SparkSession, root: str) -> DataFrame:
    """The five users whose accepted answers best cover the tags of each unanswered question."""
    return routing.route_questions(posts_table(spark, root), post_types_table(spark, root), users_table(spark, root))


# Training examples and features --------------------------------------------------------


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned example per current question and non-empty tag."""
    return training.explode_examples(documents(spark, root), "text")


def checkpoint_training_set(spark: SparkSession, root: str) -> DataFrame:
    """The training examples written to Parquet and continued from the reread copy."""
    path = layout(spark, root).path("checkpoints", "training_set")
    return checkpoint_table(training_set(spark, root), path)


def split_questions(spark: SparkSession, root: str) -> DataFrame:
    """Train or test side of every training post, by a seeded hash of its id."""
    return training.split_assignment(documents(spark, root))


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The classifier's vocabulary over the training rows: ``term, idx, count``."""
    return feat.vocabulary(written_train_terms(spark, root)).select("term", "idx", "count")


def term_count_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Raw vocabulary-term counts per training row, as sparse entries."""
    docs = written_train_terms(spark, root)
    counts = feat.document_term_counts(docs, feat.vocabulary(docs))
    rows = training.explode_examples(docs.select("id", "tags")).select("id", "pos")
    return rows.join(counts, "id").select("id", "pos", "term", "count")


def idf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency and IDF weight of every vocabulary term."""
    docs = written_train_terms(spark, root)
    return feat.idf_weights(docs, feat.vocabulary(docs))


def tfidf_vectors(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF entries per training row: count times the term's weight."""
    docs = written_train_terms(spark, root)
    vocab = feat.vocabulary(docs)
    weights = feat.idf_weights(docs, vocab).select("term", "weight")
    counts = feat.document_term_counts(docs, vocab)
    rows = training.explode_examples(docs.select("id", "tags")).select("id", "pos")
    return (
        rows.join(counts, "id")
        .join(F.broadcast(weights), "term")
        .select("id", "pos", "term", (F.col("count") * F.col("weight")).alias("value"))
    )


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct terms over all training examples."""
    return sketches.approx_distinct_terms(all_documents_with_terms(spark, root))


def approx_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent non-empty terms over all training examples."""
    return sketches.approx_top_terms(all_documents_with_terms(spark, root), k=100)


def top_terms_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent non-empty terms of each tag's examples."""
    docs = all_documents_with_terms(spark, root)
    per_doc = (
        feat.term_rows(docs, "id")
        .where(F.col("term") != F.lit(""))
        .groupBy("id", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rows = training.explode_examples(docs.select("id", "tags")).select("id", "tag")
    totals = rows.join(per_doc, "id").groupBy("tag", "term").agg(F.sum("n").alias("occurrences"))
    rank = F.row_number().over(
        Window.partitionBy("tag").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    )
    return (
        totals.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= 10)
        .select("tag", "rank", "term", F.col("occurrences").cast("long").alias("occurrences"))
    )


# Labels ----------------------------------------------------------------------------------


def saved_labels(spark: SparkSession, root: str) -> tuple[StringIndexerModel, DataFrame]:
    """The label index of the current training rows, saved and reloaded, and its counts."""
    docs = documents(spark, root).where(F.col("split") == "train")
    path = storage.new_run_folder(spark, layout(spark, root).path("checkpoints"), "labels")
    feat.label_counts(training.explode_examples(docs.select("id", "tags"))).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    feat.label_indexer([r.tag for r in counts.orderBy("label").collect()]).save(f"{path}/index")
    return StringIndexerModel.load(f"{path}/index"), counts


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Tags of the training rows numbered by frequency, saved and reloaded."""
    return saved_labels(spark, root)[1].select("tag", "label", "count")


def encoded_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every example's tag mapped to its label; tags outside the training rows get the extra label."""
    index, _ = saved_labels(spark, root)
    rows = training_set(spark, root).select("id", "pos", "tag")
    return index.transform(rows).select("id", "pos", "tag", "label")


def label_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Training-row labels decoded back to tags with the reloaded label index."""
    index, _ = saved_labels(spark, root)
    docs = documents(spark, root).where(F.col("split") == "train")
    encoded = index.transform(training.explode_examples(docs.select("id", "tags")))
    decoder = IndexToString(inputCol="label", outputCol="decoded", labels=list(index.labelsArray[0]))
    return decoder.transform(encoded).select("id", "pos", "label", "decoded")


# Model -------------------------------------------------------------------------------------


def train_topic_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit, evaluate on both splits, and publish a new topic model."""
    store = ModelStore(spark, layout(spark, root).models)
    _, evaluation = training.train(documents(spark, root), None, store)
    return evaluation


def predict_holdout(spark: SparkSession, root: str) -> DataFrame:
    """The served model's predictions for the held-out examples."""
    model = served_model(spark, root)
    docs = documents(spark, root).where(F.col("split") == "test")
    return training.predict_examples(model, docs)


def holdout_per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-tag precision, recall and F1 on the held-out examples."""
    predictions = predict_holdout(spark, root)
    return metrics.per_class(metrics.confusion(predictions, "tag", "predicted_tag"))


def retrain_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: support and held-out F1 of a model from before mid-2024 and of one from all posts."""
    posts, types = posts_table(spark, root), post_types_table(spark, root)
    earlier = posts.where(F.col("landed_at") < F.lit("2024-07-01 00:00:00+00:00").cast("timestamp"))
    return training.drift(earlier, posts, types, ModelStore(spark, layout(spark, root).path("drift")))


def tune_topic_model(spark: SparkSession, root: str) -> DataFrame:
    """Try three strengths of regularisation on validation posts; the winner is saved apart from the served model."""
    return training.tune(documents(spark, root), ModelStore(spark, layout(spark, root).path("tuned")))


def model_save_reload(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the fitted model and of its saved and reloaded copy, per held-out example."""
    store = ModelStore(spark, layout(spark, root).models)
    model = store.fitted() or TopicModel.fit(documents(spark, root).where(F.col("split") == "train"))
    path = layout(spark, root).path("checkpoints", "model_roundtrip")
    model.save(path)
    reloaded = TopicModel.load(spark, path)
    docs = documents(spark, root).where(F.col("split") == "test")
    before = training.predict_documents(model, docs).select("id", F.col("predicted_tag").alias("before"))
    after = training.predict_documents(reloaded, docs).select("id", F.col("predicted_tag").alias("after"))
    rows = training.explode_examples(docs.select("id", "tags")).select("id", "pos")
    return rows.join(before, "id").join(after, "id").select("id", "pos", "before", "after")


# Files, exports and end-to-end jobs ----------------------------------------------------------


def land_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered post row copied into the lake as Snappy Parquet, read back."""
    return jobs.land_posts(spark, posts_source(root), layout(spark, root).lake_posts)


def snapshot_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Full export of post_types and users to quoted, escaped comma-delimited text."""
    tables = {"post_types": post_types_table(spark, root), "users": users_table(spark, root)}
    return jobs.snapshot_dimensions(spark, tables, layout(spark, root))


def stage_tables(spark: SparkSession, root: str) -> DataFrame:
    """Exports and lake posts staged as Parquet; row counts per staged table."""
    snapshot_dimensions(spark, root).collect()
    land_posts(spark, root)
    return jobs.stage_tables(spark, layout(spark, root))


def daily_topic_report(spark: SparkSession, root: str) -> DataFrame:
    """Land, score with the served model, count topics and publish one CSV file."""
    served_model(spark, root)
    return jobs.daily_topic_report(spark, posts_source(root), layout(spark, root))


PUBLISHED_SCORES = "id bigint, CreationDate date, Title string, Tags string, topic string"


def weekly_retrain(spark: SparkSession, root: str) -> DataFrame:
    """Export dimensions, stage, retrain and publish; evaluation rows per split."""
    dims = {"post_types": post_types_table(spark, root), "users": users_table(spark, root)}
    return jobs.weekly_retrain(spark, posts_source(root), dims, layout(spark, root))
