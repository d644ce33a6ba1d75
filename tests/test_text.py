"""Column functions on small hand-made inputs, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topiclake.functions import clean_body, clean_text, distinct_tag_names, parse_tags, strip_html
from topiclake.functions.split import split_side
from topiclake.operators import features as feat


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


# All bodies, URLs and tag strings below are made up for the tests.
@pytest.mark.parametrize(
    "body, expected",
    [
        ("<p>one</p><p>two</p>", "onetwo"),
        ("a < b and c > d", "a  d"),
        ("<a\nhref=x>y</a>", "<a\nhref=x>y"),
        ("x &lt; y", "x &lt; y"),
        ("", ""),
        (None, None),
    ],
)
def test_strip_html(spark, body, expected):
    assert one(spark, strip_html, body) == expected


@pytest.mark.parametrize(
    "text, expected, strict",
    [
        ("See http://x.io/a?b=1 NOW!", "see now", False),
        ("httpclient vs HttpClient", "vs httpclient", False),
        ("HTTPS://UPPER.example stays", "https upper example stays", False),
        ("Row_Id[0]", "row_id[ ]", False),
        ("Row_Id[0]", "row id", True),
        ("x &lt; y", "x lt y", False),
        ("Café 42", "caf", False),
        ("tab\tand\r\nCRLF nbsp", "tab and crlf nbsp", False),
        ("   ", "", False),
        ("12345", "", False),
        ("emoji 😀 ﬁ ligature", "emoji ligature", False),
    ],
)
def test_clean_text(spark, text, expected, strict):
    assert one(spark, lambda c: clean_text(c, strict=strict), text) == expected


def test_clean_body_fuses_words_across_tags(spark):
    assert one(spark, clean_body, "<p>Hello</p><b>World</b> <code>x=1</code>") == "helloworld x"


@pytest.mark.parametrize(
    "tags, expected",
    [
        ("<c#><asp.net>", ["c#", "asp.net"]),
        ("<a><a>", ["a", "a"]),
        ("", [""]),
        (None, None),
    ],
)
def test_parse_tags(spark, tags, expected):
    assert one(spark, parse_tags, tags) == expected


@pytest.mark.parametrize(
    "tags, expected",
    [("<b><a><b>", ["b", "a"]), ("", []), (None, []), ("<c++><C++>", ["c++", "C++"])],
)
def test_distinct_tag_names(spark, tags, expected):
    assert one(spark, distinct_tag_names, tags) == expected


@pytest.mark.parametrize(
    "text, tokens",
    [("", [""]), (" A  b ", ["", "a", "", "b"]), ("one two", ["one", "two"])],
)
def test_tokenizer_keeps_inner_empty_tokens(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "text string")
    assert feat.tokenizer().transform(df).first()["tokens"] == tokens


def test_stop_words_ignore_case_and_keep_empty(spark):
    df = spark.createDataFrame([(["The", "", "cat", "DON", "s", "cat"],)], "tokens array<string>")
    assert feat.stopword_remover().transform(df).first()["filtered"] == ["", "cat", "cat"]


def test_split_is_a_function_of_the_id(spark):
    ids = spark.range(0, 2000).select(F.col("id"))
    a = {r.id: r.s for r in ids.select("id", split_side("id").alias("s")).collect()}
    b = {r.id: r.s for r in ids.repartition(7).select("id", split_side("id").alias("s")).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.07 < share < 0.13
