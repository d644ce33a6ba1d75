"""Who works on which topic, and how fast questions get their accepted answer.

Both analyses follow the forum's own links between posts on the current
versions: an answer belongs to the question named by its ``ParentId`` and
inherits that question's tags; a question's ``AcceptedAnswerId`` names its
accepted answer. Links to posts that are not present simply find no partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.functions.text import distinct_tag_names
from topiclake.operators.posts import QUESTION, current_versions, of_type

ANSWER = "Answer"
LINK_COLUMNS = ["PostTypeId", "OwnerUserId", "ParentId", "AcceptedAnswerId", "Tags", "CreationDate",
                "LastEditDate", "landed_at"]


def user_tag_activity(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """``user_id, tag, questions, answers`` per author and tag.

    ``questions`` counts the author's current questions carrying the tag;
    ``answers`` counts the author's current answers whose question carries it.
    Posts without an author (deleted accounts) are not attributed. Answers are
    first counted per (author, question), a partial aggregate, so a question
    with very many answers joins to its tags once per answering author.
    """
    current = current_versions(posts, LINK_COLUMNS)
    question_tags = of_type(current, post_types, QUESTION).select(
        F.col("id").alias("qid"), "OwnerUserId", F.explode(distinct_tag_names("Tags")).alias("tag")
    )
    asked = (
        question_tags.where(F.col("OwnerUserId").isNotNull())
        .groupBy(F.col("OwnerUserId").alias("user_id"), "tag")
        .agg(F.count(F.lit(1)).alias("questions"))
    )
    answered = (
        of_type(current, post_types, ANSWER)
        .where(F.col("OwnerUserId").isNotNull() & F.col("ParentId").isNotNull())
        .groupBy(F.col("OwnerUserId").alias("user_id"), F.col("ParentId").alias("qid"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(question_tags.select("qid", "tag"), "qid")
        .groupBy("user_id", "tag")
        .agg(F.sum("n").alias("answers"))
    )
    return (
        asked.join(answered, ["user_id", "tag"], "full_outer")
        .na.fill(0, ["questions", "answers"])
        .select(
            "user_id",
            "tag",
            F.col("questions").cast("long").alias("questions"),
            F.col("answers").cast("long").alias("answers"),
        )
    )


def answer_latency(posts: DataFrame, post_types: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``tag, answered, within_week, avg_days, median_days, max_days`` per tag.

    For each current question whose accepted answer is present, the latency is
    the days from the question's creation to the answer's creation. The median
    is ``percentile_approx`` (a mergeable sketch with rank error about
    ``1/accuracy``), so a tag on a third of all questions is summarised
    without collecting its values in one task.
    """
    current = current_versions(posts, LINK_COLUMNS)
    questions = of_type(current, post_types, QUESTION).where(F.col("AcceptedAnswerId").isNotNull())
    answers = current.select(F.col("id").alias("aid"), F.col("CreationDate").alias("answered_on"))
    linked = questions.join(answers, questions["AcceptedAnswerId"] == answers["aid"]).select(
        F.explode(distinct_tag_names("Tags")).alias("tag"),
        F.datediff("answered_on", "CreationDate").alias("days"),
    )
    return linked.groupBy("tag").agg(
        F.count(F.lit(1)).alias("answered"),
        F.count(F.when(F.col("days") <= 7, 1)).alias("within_week"),
        F.avg("days").alias("avg_days"),
        F.percentile_approx("days", 0.5, accuracy).cast("int").alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def unanswered_questions(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """``tag, week, questions, unanswered`` per tag and creation week (Monday).

    A current question is unanswered when no current answer names it as its
    ``ParentId``. Answered question ids are reduced to distinct ids first (a
    partial aggregate), so a question with very many answers contributes one
    row to the join.
    """
    current = current_versions(posts, LINK_COLUMNS)
    answered = (
        of_type(current, post_types, ANSWER)
        .where(F.col("ParentId").isNotNull())
        .select(F.col("ParentId").alias("qid"))
        .distinct()
        .withColumn("has_answer", F.lit(True))
    )
    questions = of_type(current, post_types, QUESTION).select(
        "id", "Tags", F.to_date(F.date_trunc("week", F.col("CreationDate"))).alias("week")
    )
    flagged = questions.join(answered, questions["id"] == answered["qid"], "left")
    return (
        flagged.select(F.explode(distinct_tag_names("Tags")).alias("tag"), "week", "has_answer")
        .groupBy("tag", "week")
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.count(F.when(F.col("has_answer").isNull(), 1)).alias("unanswered"),
        )
    )
