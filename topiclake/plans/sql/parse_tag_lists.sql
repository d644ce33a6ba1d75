-- Packed Tags split into lists, per distinct (id, landed_at).
SELECT DISTINCT id, landed_at, string_split(trim(replace(replace(Tags, '<', ' '), '>', '')), ' ') AS tags FROM posts
