"""Text expressions evaluated on the JVM: Unicode white space, tokens, entities, bigrams."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space as str.split() sees it
WHITESPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# entity -> text, applied in this order
HTML_ENTITIES = [("&amp;", "&"), ("&quot;", '"'), ("&#39;", "'"), ("&lt;", "<"), ("&gt;", ">"), ("&nbsp;", " ")]


def ws_tokens(text: Column) -> Column:
    """Split on runs of white space; empty pieces dropped."""
    return F.filter(F.split(text, WHITESPACE + "+", -1), lambda t: t != "")


def strip_ws(text: Column) -> Column:
    return F.regexp_replace(text, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def unescape_entities(text: Column) -> Column:
    for entity, plain in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def contains_ci(text: Column, term: str) -> Column:
    """Case-insensitive substring test with Unicode case folding; NULL text never matches."""
    return F.coalesce(text.rlike("(?iu)" + re.escape(term)), F.lit(False))


def starts_with_ci(text: Column, term: str) -> Column:
    return F.coalesce(text.rlike("(?iu)^" + re.escape(term)), F.lit(False))


def is_upper_token(tok: Column) -> Column:
    """Has a letter and no lower-case letter."""
    return tok.rlike(r"\p{L}") & ~tok.rlike(r"\p{Ll}")


def bigrams(tokens: Column) -> Column:
    """Neighbouring token pairs; none for fewer than two tokens."""
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(1))),
                        lambda i: F.concat_ws(" ", F.get(tokens, i - 1), F.get(tokens, i)))
    return F.when(F.size(tokens) > 1, pairs).otherwise(F.array().cast("array<string>"))


def with_match_spans(df: DataFrame, text: str, pattern: str, out: str = "spans") -> DataFrame:
    """Add all non-overlapping matches of ``pattern`` with (start, end) in code points.

    Offsets come from the lengths of the pieces between matches, so they count
    characters the way the text is stored, not UTF-16 units.  The piece and match
    arrays are materialized as columns first, so the per-match lambda does not
    re-run the regex.
    """
    d = (df.withColumn("_found", F.regexp_extract_all(F.col(text), F.lit(pattern), 0))
         .withColumn("_lp", F.transform(F.split(F.col(text), pattern, -1), lambda x: F.length(x)))
         .withColumn("_lm", F.transform("_found", lambda x: F.length(x))))

    def span(m, k):
        before = (F.aggregate(F.slice("_lp", 1, k + 1), F.lit(0), lambda a, x: a + x)
                  + F.aggregate(F.slice("_lm", 1, k), F.lit(0), lambda a, x: a + x))
        return F.struct(before.alias("start"), (before + F.length(m)).alias("end"), m.alias("text"))

    return d.withColumn(out, F.transform("_found", span)).drop("_found", "_lp", "_lm")
