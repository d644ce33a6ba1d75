-- Posts converted to the declared 32-bit integer, float and date types.
SELECT TRY_CAST(id AS INTEGER) AS id, TRY_CAST(AcceptedAnswerId AS INTEGER) AS AcceptedAnswerId, AnswerCount, Body, CommentCount,
       CreationDate, FavoriteCount, LastEditDate, LastEditorDisplayName, TRY_CAST(LastEditorUserId AS INTEGER) AS LastEditorUserId,
       TRY_CAST(OwnerUserId AS INTEGER) AS OwnerUserId, TRY_CAST(ParentId AS INTEGER) AS ParentId,
       TRY_CAST(PostTypeId AS INTEGER) AS PostTypeId, Score, Tags, Title, ViewCount
FROM posts
