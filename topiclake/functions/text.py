"""Column functions that turn raw post HTML and packed tag strings into model input.

Every function takes a ``Column`` (or a column name) and returns a ``Column``
built only from Spark's built-in expressions, so the whole cleaning chain runs
inside whole-stage code generation with no Python on the hot path. Null in
gives null out.

The cleaning rules are deliberately literal, because training and scoring must
see the same tokens:

* HTML tags are deleted, not replaced by a space, so words on both sides of a
  tag fuse (``<p>one</p><p>two</p>`` becomes ``onetwo``). A tag is the shortest
  ``<...>`` on one line; tags that span a line break and HTML entities such as
  ``&lt;`` survive.
* A URL is the case-sensitive text ``http`` and everything up to the next
  white-space character; upper-case ``HTTP`` is not a URL.
* The default character filter keeps the ASCII range ``A-Z`` to ``a-z`` *as a
  range*, which also keeps ``[ \\ ] ^ _ `` and the backtick; ``strict=True``
  keeps letters only. Digits and non-ASCII letters become word breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag: '<', then the fewest characters up to the next '>', with no line break
# (Java's '.' excludes line terminators).
HTML_TAG = r"<.*?>"
# A URL: 'http' plus every following character up to white space
# (Java's \S excludes space, tab, LF, VT, FF and CR).
URL = r"http\S*"
# Characters replaced by a space; 'A-z' is an ASCII range that spans the six
# punctuation characters between 'Z' and 'a'.
NOT_LETTER_RANGE = r"[^a-zA-z]"
NOT_LETTER_STRICT = r"[^a-zA-Z]"
WHITESPACE_RUN = r"\s+"
# Names between angle brackets in a packed tag string such as '<a><b>'.
BRACKETED_NAME = r"<([^>]*)>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(c: Column | str) -> Column:
    """Delete every one-line ``<...>`` tag, fusing neighbouring words."""
    return F.regexp_replace(_col(c), HTML_TAG, "")


def strip_urls(c: Column | str) -> Column:
    """Delete case-sensitive ``http`` URLs up to the next white space."""
    return F.regexp_replace(_col(c), URL, "")


def letters_only(c: Column | str, strict: bool = False) -> Column:
    """Replace each character outside the letter range by a space."""
    return F.regexp_replace(_col(c), NOT_LETTER_STRICT if strict else NOT_LETTER_RANGE, " ")


def collapse_whitespace(c: Column | str) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def lower_trim(c: Column | str) -> Column:
    """Lower-case, then trim spaces from both ends."""
    return F.trim(F.lower(_col(c)))


def clean_text(c: Column | str, strict: bool = False) -> Column:
    """URL removal, character filter, space collapse, lower-case and trim.

    HTML removal is a separate, earlier step (:func:`strip_html`); use
    :func:`clean_body` for the full chain the classifier reads.
    """
    return lower_trim(collapse_whitespace(letters_only(strip_urls(c), strict=strict)))


def clean_body(c: Column | str, strict: bool = False) -> Column:
    """The full body-to-text chain: :func:`strip_html`, then :func:`clean_text`."""
    return clean_text(strip_html(c), strict=strict)


def model_text(c: Column | str, clean: bool = True, strict: bool = False) -> Column:
    """Text handed to the tokenizer: the cleaned (or raw) body, never null.

    Callers drop null bodies first; the ``coalesce`` only matters because the
    optimiser may evaluate the tokenizer inside inferred filters *before* the
    null check, where a null input would fail.
    """
    text = clean_body(c, strict=strict) if clean else _col(c)
    return F.coalesce(text, F.lit(""))


def parse_tags(c: Column | str) -> Column:
    """Split a packed ``<a><b>`` string the way the topic pipeline always has.

    ``<`` becomes a space and ``>`` is deleted; the result is trimmed of spaces
    and split at every single space, keeping order and repeats. An empty string
    therefore gives ``[""]``; null gives null.
    """
    return F.split(F.trim(F.translate(_col(c), "<>", " ")), " ")


def tag_names(c: Column | str) -> Column:
    """The names between angle brackets, in order, repeats and empties kept."""
    return F.regexp_extract_all(_col(c), F.lit(BRACKETED_NAME), 1)


def distinct_tag_names(c: Column | str) -> Column:
    """Distinct non-empty names between angle brackets; null Tags give ``[]``."""
    names = F.coalesce(tag_names(c), F.array().cast("array<string>"))
    return F.array_distinct(F.filter(names, lambda x: x != F.lit("")))
