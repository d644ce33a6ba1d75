-- Per UTC landing day: rows, rows more than seven days late, largest lag.
SELECT day, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE lag > 7) AS BIGINT) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag
FROM (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day,
             CAST(timezone('UTC', landed_at) AS DATE) - coalesce(LastEditDate, CreationDate) AS lag
      FROM posts)
GROUP BY day
