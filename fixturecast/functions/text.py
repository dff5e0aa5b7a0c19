"""Text expressions: white-space trimming and the team-name match key."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters Python's str.strip removes: ASCII white space, the information
# separators, next line, no-break spaces and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip`` does (Spark's ``trim`` keeps tabs).

    ``btrim`` with an explicit character set is a plain scan, with no regular expression.
    """
    return F.btrim(col, F.lit(WHITESPACE))


@F.arrow_udf(T.StringType())
def decomposed(names: pa.Array) -> pa.Array:
    """Compatibility decomposition (NFKD): accents become marks of their own, ligatures letters."""
    return pc.utf8_normalize(names, form="NFKD")


def with_name_key(names: DataFrame, col: str, out: str = "name_key") -> DataFrame:
    """Add the match key of ``col``: its letters and digits, without accents, in lower case.

    Spark has no Unicode normalisation function; whole Arrow batches go through one
    vectorised call for it, and the rest is Spark's. Callers pass distinct spellings, so
    this work grows with the vocabulary of team names, not with the fact rows.
    """
    plain = F.lower(F.regexp_replace(decomposed(F.col(col)), r"\p{M}+", ""))
    return names.withColumn(out, F.regexp_replace(plain, r"[^\p{L}\p{N}]+", ""))
