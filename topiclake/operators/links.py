"""Links between posts and users that lead nowhere, or to the wrong post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.operators.posts import current_versions

POST_LINKS = ("AcceptedAnswerId", "ParentId")
USER_LINKS = ("OwnerUserId", "LastEditorUserId")


def broken_links(posts: DataFrame, users: DataFrame) -> DataFrame:
    """``id, link, target, reason`` for every broken link of a current post.

    ``missing``: no current post or user has that id. ``other_question``: the
    accepted answer is a post that does not name this one as its parent. The four
    link columns become rows and meet one table of all link targets in one join. A
    target that many posts name (a busy author, a deleted account) is one row there,
    so adaptive execution can split its side of the join.
    """
    current = current_versions(posts, [*POST_LINKS, *USER_LINKS])
    links = F.array(*(
        F.struct(F.lit(c).alias("link"), F.lit(c in USER_LINKS).alias("to_user"), F.col(c).alias("target"))
        for c in (*POST_LINKS, *USER_LINKS)
    ))
    links = current.select("id", F.explode(links).alias("l")).select("id", "l.*").where(F.col("target").isNotNull())
    people = users.select(F.lit(True).alias("to_user"), F.col("id").alias("target"), F.lit(None).cast("long").alias("parent"))
    targets = current.select(F.lit(False).alias("to_user"), F.col("id").alias("target"), F.col("ParentId").alias("parent"))
    found = links.join(targets.unionByName(people.distinct()).withColumn("found", F.lit(True)), ["to_user", "target"], "left")
    elsewhere = (F.col("link") == "AcceptedAnswerId") & ~F.col("parent").eqNullSafe(F.col("id"))
    reason = F.when(F.col("found").isNull(), "missing").when(elsewhere, "other_question")
    return found.select("id", "link", "target", reason.alias("reason")).where(F.col("reason").isNotNull())
