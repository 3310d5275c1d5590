"""Text helpers used by alerts and answers, all built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes by default: the Unicode white space
# code points plus the ASCII information separators 0x1C-0x1F.
_STRIP_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)

# A sentence: a maximal run of characters other than the end marks, plus the
# run of end marks right after it.
_SENTENCE = "[^.!?]+[.!?]*"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space, newlines and Unicode spaces included."""
    return F.regexp_replace(text, f"^{_STRIP_CLASS}+|{_STRIP_CLASS}+\\z", "")


def truncate_sentences(text: Column, max_sentences: int = 10) -> Column:
    """The first ``max_sentences`` sentences joined back together; null stays null.

    End marks before the first sentence are dropped; white space inside the
    kept sentences is left as it is.
    """
    sentences = F.regexp_extract_all(text, F.lit(_SENTENCE), 0)
    return F.array_join(F.slice(sentences, 1, max_sentences), "")


def _quoted(item: Column) -> Column:
    # Python's repr of a str: single quotes unless the text holds a single
    # quote and no double quote.
    escaped_single = F.regexp_replace(F.regexp_replace(item, "\\\\", "\\\\\\\\"), "'", "\\\\'")
    escaped_double = F.regexp_replace(item, "\\\\", "\\\\\\\\")
    use_double = item.contains("'") & ~item.contains('"')
    return (
        F.when(item.isNull(), F.lit("None"))
        .when(use_double, F.concat(F.lit('"'), escaped_double, F.lit('"')))
        .otherwise(F.concat(F.lit("'"), escaped_single, F.lit("'")))
    )


def python_list_literal(items: Column) -> Column:
    """An array of strings written as a Python list literal, e.g. ``['a', 'b']``.

    An empty array gives ``[]`` and a null array ``None``.
    """
    body = F.array_join(F.transform(items, _quoted), ", ")
    return F.when(items.isNull(), F.lit("None")).otherwise(F.concat(F.lit("["), body, F.lit("]")))


def numbered_citations(sources: Column) -> Column:
    """``[1] source`` per item in rank order, joined by newlines; null sources as empty."""
    lines = F.transform(
        sources,
        lambda s, i: F.concat(F.lit("["), (i + 1).cast("string"), F.lit("] "), F.coalesce(s, F.lit(""))),
    )
    return F.array_join(lines, "\n")
