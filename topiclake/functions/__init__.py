"""Column-level building blocks: text cleaning, tag parsing and the split hash."""

from topiclake.functions.split import split_bucket, split_side, train_test_split
from topiclake.functions.text import (
    clean_body,
    clean_text,
    collapse_whitespace,
    distinct_tag_names,
    letters_only,
    lower_trim,
    model_text,
    parse_tags,
    strip_html,
    strip_urls,
    tag_names,
)

__all__ = [
    "clean_body",
    "clean_text",
    "collapse_whitespace",
    "distinct_tag_names",
    "letters_only",
    "lower_trim",
    "model_text",
    "parse_tags",
    "split_bucket",
    "split_side",
    "strip_html",
    "strip_urls",
    "tag_names",
    "train_test_split",
]
