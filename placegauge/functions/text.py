"""Trimming and matching helpers for string columns."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` would leave tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def contains_all_keywords(text: Column, *keywords: str) -> Column:
    """Check whether the text contains every keyword, ignoring case. Keywords must be lowercase."""
    return reduce(
        operator.and_, (F.lower(text).contains(keyword) for keyword in keywords)
    )
