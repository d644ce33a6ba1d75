"""Table schemas of the forum data.

Two families of schemas live here:

* the *lake* schemas (``POSTS``, ``USERS``, ``POST_TYPES``), which are what the
  landed tables hold: 64-bit ids, dates, a single-precision score, plus the two
  delivery columns ``source_file`` and ``landed_at`` on posts;
* the *declared source* schema of posts (``POSTS_DECLARED``), the 17 columns of
  the upstream database with 32-bit integer ids, used by type conformance.
"""

from __future__ import annotations

from pyspark.sql import types as T

POSTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("AcceptedAnswerId", T.LongType()),
        T.StructField("AnswerCount", T.IntegerType()),
        T.StructField("Body", T.StringType()),
        T.StructField("CommentCount", T.IntegerType()),
        T.StructField("CreationDate", T.DateType()),
        T.StructField("FavoriteCount", T.IntegerType()),
        T.StructField("LastEditDate", T.DateType()),
        T.StructField("LastEditorDisplayName", T.StringType()),
        T.StructField("LastEditorUserId", T.LongType()),
        T.StructField("OwnerUserId", T.LongType()),
        T.StructField("ParentId", T.LongType()),
        T.StructField("PostTypeId", T.LongType()),
        T.StructField("Score", T.FloatType()),
        T.StructField("Tags", T.StringType()),
        T.StructField("Title", T.StringType()),
        T.StructField("ViewCount", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

POST_COLUMNS = [f.name for f in POSTS.fields]

# The 17 columns of the upstream posts table, in source order, with the types
# the source declares (32-bit integers, single-precision score, dates).
POSTS_DECLARED = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("AcceptedAnswerId", T.IntegerType()),
        T.StructField("AnswerCount", T.IntegerType()),
        T.StructField("Body", T.StringType()),
        T.StructField("CommentCount", T.IntegerType()),
        T.StructField("CreationDate", T.DateType()),
        T.StructField("FavoriteCount", T.IntegerType()),
        T.StructField("LastEditDate", T.DateType()),
        T.StructField("LastEditorDisplayName", T.StringType()),
        T.StructField("LastEditorUserId", T.IntegerType()),
        T.StructField("OwnerUserId", T.IntegerType()),
        T.StructField("ParentId", T.IntegerType()),
        T.StructField("PostTypeId", T.IntegerType()),
        T.StructField("Score", T.FloatType()),
        T.StructField("Tags", T.StringType()),
        T.StructField("Title", T.StringType()),
        T.StructField("ViewCount", T.IntegerType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("Age", T.IntegerType()),
        T.StructField("CreationDate", T.DateType()),
        T.StructField("DisplayName", T.StringType()),
        T.StructField("DownVotes", T.IntegerType()),
        T.StructField("EmailHash", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Reputation", T.IntegerType()),
        T.StructField("UpVotes", T.IntegerType()),
        T.StructField("Views", T.IntegerType()),
        T.StructField("WebsiteUrl", T.StringType()),
        T.StructField("AccountId", T.LongType()),
    ]
)

POST_TYPES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("Type", T.StringType()),
    ]
)

SCHEMAS = {"posts": POSTS, "users": USERS, "post_types": POST_TYPES}
