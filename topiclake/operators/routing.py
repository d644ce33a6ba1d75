"""Who can answer a question: users ranked by their accepted answers on its tags.

A user's record on a tag is the number of questions with that tag whose accepted
answer is theirs; their points for a question add up their records on its tags.
Joining questions with the records of their tags would pair every question of a
common tag with every expert on it. Two facts avoid that, and keep the result exact:

* Points depend on the tags alone, so each distinct tag set is ranked once.
* A user who has records on some tags of a set, and on no others of it, can be among
  its best only when they are among the best of those with records on all these tags.
  So the best of every subset that occurs are found once, and a set compares the few
  best of its subsets. The work grows with the subsets that each user has, not with
  sets times experts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclake import storage
from topiclake.functions.text import distinct_tag_names
from topiclake.operators.activity import ANSWER
from topiclake.operators.posts import QUESTION, current_versions, of_type
from topiclake.sources.lake import checkpoint_table

COLUMNS = ["PostTypeId", "OwnerUserId", "ParentId", "AcceptedAnswerId", "Tags"]
#: Tag sets up to this size are ranked by their subsets, of which a set of n tags has 2^n - 1.
SUBSET_TAGS = 6


def answer_records(questions: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, tag, n``: questions with the tag whose accepted answer is a post of the user."""
    owners = posts.select(F.col("id").alias("AcceptedAnswerId"), F.col("OwnerUserId").alias("user_id"))
    answered = questions.join(owners, "AcceptedAnswerId").select("user_id", F.explode("tags").alias("tag"))
    records = answered.groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("n"))
    return records.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")


def _subsets(tags: str):
    """All subsets of a sorted array of tags but the empty one, each sorted."""
    return F.expr(f"transform(sequence(1, shiftleft(1, size({tags})) - 1), m -> filter({tags}, (t, i) -> (shiftright(m, i) & 1) = 1))")


def _extended(held: DataFrame, records: DataFrame, longer: DataFrame) -> DataFrame:
    """``subset, user_id, points`` with one more tag, for ``longer`` subsets in which the user has a record on all.

    ``longer`` holds ``subset, tag``: a subset and the tag that may follow it. Each row looks
    for that tag among the user's own or among those that may follow, whichever are fewer.
    """
    own = records.groupBy("user_id").agg(F.count(F.lit(1)).alias("own"))
    choices = longer.groupBy("subset").agg(F.count(F.lit(1)).alias("choices"))
    rows = held.join(choices, "subset").join(own, "user_id")
    by_user = rows.where(F.col("own") <= F.col("choices")).join(records, "user_id")
    by_user = by_user.where(F.col("tag") > F.element_at("subset", -1)).join(longer, ["subset", "tag"], "left_semi")
    by_subset = rows.where(F.col("own") > F.col("choices")).join(longer, "subset").join(records, ["user_id", "tag"])
    return by_user.unionByName(by_subset).select(
        F.array_append("subset", F.col("tag")).alias("subset"), "user_id", (F.col("points") + F.col("n")).alias("points")
    )


def best_users(tag_sets: DataFrame, records: DataFrame, k: int) -> DataFrame:
    """``tags, user_id, points, rank``: the ``k`` users with the most points for each distinct set in ``tags``.

    Ties go to the lower user id. Sets of more than ``SUBSET_TAGS`` tags add up every record on their tags.
    """
    spark = records.sparkSession
    folder = storage.new_run_folder(spark, storage.shared_root(spark), "best-users")
    short = F.size("tags") <= SUBSET_TAGS
    parts = tag_sets.where(short).withColumn("sorted", F.array_sort("tags")).select("tags", F.explode(_subsets("sorted")).alias("subset"))
    parts = checkpoint_table(parts, f"{folder}/parts", persist=False)
    subsets = parts.select("subset").distinct()

    best_of = Window.partitionBy("subset").orderBy(F.desc("points"), "user_id")
    held = records.select(F.array("tag").alias("subset"), "user_id", F.col("n").alias("points")).join(subsets, "subset", "left_semi")
    leaders = []
    for size in range(1, (parts.agg(F.max(F.size("subset"))).first()[0] or 0) + 1):
        if size > 1:
            longer = subsets.where(F.size("subset") == size).select(
                F.slice("subset", 1, size - 1).alias("subset"), F.element_at("subset", -1).alias("tag")
            )
            held = _extended(held, records, longer)
        held = checkpoint_table(held, f"{folder}/held-{size}", persist=False)
        leaders.append(held.withColumn("place", F.row_number().over(best_of)).where(F.col("place") <= k))

    every = tag_sets.where(~short).select("tags", F.explode("tags").alias("tag")).join(records, "tag")
    found = every.groupBy("tags", "user_id").agg(F.sum("n").alias("points"))
    for best in leaders:
        found = found.unionByName(parts.join(best, "subset").select("tags", "user_id", "points"))
    # A user can lead several subsets of a set: the largest has all their points.
    found = found.groupBy("tags", "user_id").agg(F.max("points").alias("points"))
    in_set = Window.partitionBy("tags").orderBy(F.desc("points"), "user_id")
    return found.withColumn("rank", F.row_number().over(in_set)).where(F.col("rank") <= k)


def route_questions(posts: DataFrame, post_types: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """``id, rank, user_id, DisplayName, points``: the ``k`` users to ask about each unanswered question.

    A question is unanswered when no answer names it as its parent. Its owner is never
    suggested; questions without tags or candidates give no row.
    """
    spark = posts.sparkSession
    folder = storage.new_run_folder(spark, storage.shared_root(spark), "routing")
    current = checkpoint_table(current_versions(posts, COLUMNS), f"{folder}/posts", persist=False)
    questions = of_type(current, post_types, QUESTION).select(
        "id", "OwnerUserId", "AcceptedAnswerId", F.array_sort(distinct_tag_names("Tags")).alias("tags")
    )
    records = checkpoint_table(answer_records(questions, current, users), f"{folder}/records", persist=False)
    answered = of_type(current, post_types, ANSWER).select(F.col("ParentId").alias("id"))
    waiting = questions.join(answered, "id", "left_anti").where(F.size("tags") > 0)

    # One more than asked for, since the owner may be among them.
    best = best_users(waiting.select("tags").distinct(), records, k + 1)
    best = best.join(users.select(F.col("id").alias("user_id"), "DisplayName"), "user_id")
    lists = best.groupBy("tags").agg(F.sort_array(F.collect_list(F.struct("rank", "user_id", "DisplayName", "points"))).alias("best"))
    others = F.slice(F.filter("best", lambda b: ~b["user_id"].eqNullSafe(F.col("OwnerUserId"))), 1, k)
    found = waiting.join(lists, "tags").select("id", F.posexplode(others).alias("pos", "b"))
    return found.select("id", (F.col("pos") + 1).alias("rank"), "b.user_id", "b.DisplayName", "b.points")
