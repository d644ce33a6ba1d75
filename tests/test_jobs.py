"""End-to-end jobs: outputs, reruns and file layout."""

from __future__ import annotations

import glob
import os

from topiclake.plans import jobs, queries
from topiclake.sources.lake import publish_single_csv


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_land_posts_copies_every_row_and_reruns(spark, sf0001):
    first = queries.land_posts(spark, sf0001)
    assert rows_of(first) == rows_of(queries.posts_table(spark, sf0001))
    second = queries.land_posts(spark, sf0001)
    assert second.count() == queries.posts_table(spark, sf0001).count()
    lake = queries.layout(spark, sf0001).lake_posts
    files = glob.glob(f"{lake.replace('file:', '')}/*.parquet")
    assert files and all(".snappy." in f for f in files)


def test_snapshot_and_stage_reruns(spark, sf0001):
    for _ in range(2):
        counts = {r.table: (r.rows, r.columns) for r in queries.snapshot_dimensions(spark, sf0001).collect()}
        assert counts == {"post_types": (8, 2), "users": (queries.users_table(spark, sf0001).count(), 12)}
    export = queries.layout(spark, sf0001).export("users")
    names = os.listdir(export.replace("file:", ""))
    assert any(n.endswith(".txt") for n in names)
    staged = {r.table: r.rows for r in queries.stage_tables(spark, sf0001).collect()}
    assert staged["posts"] == queries.posts_table(spark, sf0001).count()


def test_publish_single_csv_leaves_exactly_one_file(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 9)], "tag string, questions long")
    target = f"{scratch}/report/out.csv"
    os.makedirs(os.path.dirname(target))
    with open(target, "w") as f:
        f.write("old report\n")  # a made-up earlier report to be replaced
    for _ in range(2):
        publish_single_csv(df.repartition(3), target, ["questions", "tag"])
    assert os.listdir(os.path.dirname(target)) == ["out.csv"]
    with open(target) as f:
        assert f.read().splitlines() == ["tag,questions", "a,2", "b,2", "c,9"]


def test_numbered_lines_follow_file_order(spark, scratch):
    path = f"{scratch}/lines.csv"
    with open(path, "w") as f:
        f.write("h1,h2\n" + "".join(f"r{i},{i}\n" for i in range(250)))
    raw = spark.read.option("header", "false").csv(path)
    rows = jobs.numbered_lines(raw, limit=100).orderBy("line").collect()
    assert len(rows) == 100 and rows[0]._c0 == "h1" and rows[99]._c0 == "r98"


def test_validate_posts_writes_valid_and_quarantine(spark, odd):
    checked = queries.validate_posts(spark, odd)
    path = queries.layout(spark, odd).path("lake", "validated_posts").replace("file:", "")
    assert os.path.isdir(f"{path}/valid=true") and os.path.isdir(f"{path}/valid=false")
    bad = checked.where("NOT valid").collect()
    assert bad and all(r.reasons for r in bad)


def test_weekly_retrain_reruns_to_the_same_evaluation(spark, sf0001):
    first = sorted(map(tuple, queries.weekly_retrain(spark, sf0001).collect()))
    second = sorted(map(tuple, queries.weekly_retrain(spark, sf0001).collect()))
    assert [r[0] for r in first] == ["test", "train"]
    assert [r[:2] for r in first] == [r[:2] for r in second]
    for a, b in zip(first, second):
        assert abs(a[2] - b[2]) < 1e-9
