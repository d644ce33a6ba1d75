"""Answer latency against a brute-force computation in pandas."""

from __future__ import annotations

import duckdb

from topiclake.plans import queries


def test_answer_latency_matches_brute_force(spark, sf001):
    got = {r.tag: r for r in queries.answer_latency(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    pdf = con.sql(
        f"""
        WITH cur AS (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY (LastEditDate IS NOT NULL) DESC,
                 LastEditDate DESC, landed_at DESC) rn FROM read_parquet('{sf001}/posts.parquet')) WHERE rn = 1)
        SELECT q.Tags, a.CreationDate - q.CreationDate AS days
        FROM cur q JOIN cur a ON q.AcceptedAnswerId = a.id
        WHERE q.PostTypeId IN (SELECT id FROM read_parquet('{sf001}/post_types.parquet') WHERE Type = 'Question')
        """
    ).df()
    import re

    per_tag: dict[str, list[int]] = {}
    for tags, days in zip(pdf["Tags"], pdf["days"]):
        for tag in {t for t in re.findall(r"<([^>]*)>", tags or "") if t}:
            per_tag.setdefault(tag, []).append(int(days))
    assert set(got) == set(per_tag)
    for tag, values in per_tag.items():
        values.sort()
        row = got[tag]
        assert row.answered == len(values)
        assert row.within_week == sum(v <= 7 for v in values)
        assert abs(row.avg_days - sum(values) / len(values)) < 1e-9
        assert row.max_days == values[-1]
        lo, hi = values[(len(values) - 1) // 2], values[len(values) // 2]
        assert values[0] <= row.median_days <= values[-1]
        assert lo - 1 <= row.median_days <= hi + 1
