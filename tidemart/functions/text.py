"""Search-phrase tokenising.

A phrase is NFKC-normalised and lower-cased, then split left to right into
maximal runs of digits and non-Han letters, and single Han characters;
everything else separates tokens.  So 'PRO  Case', 'pro case' and the
full-width 'ｐｒｏ case' give the same tokens.

Spark SQL has no Unicode normalisation function, so that one step runs in an
Arrow-batched pandas UDF; lower-casing stays beside it (it must follow the
normalisation), and the token split is a JVM-side regular expression.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# One Han character, or a run of letters and decimal digits that are not Han.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"
# The same, with neighbouring Han characters together.
RUN_PATTERN = r"\p{IsHan}+|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"


@F.pandas_udf(StringType())
def nfkc_lower(phrases: pd.Series) -> pd.Series:
    """NFKC-normalise, then lower-case, a batch of phrases (nulls stay null)."""
    return phrases.str.normalize("NFKC").str.lower()


def tokens(phrase: Column) -> Column:
    """array<string> of the phrase's tokens, in order."""
    return F.regexp_extract_all(nfkc_lower(phrase), F.lit(TOKEN_PATTERN), F.lit(0))


def runs(text: Column) -> Column:
    """array<string> of the text's runs of Han characters and of other letters and digits, in order."""
    return F.regexp_extract_all(nfkc_lower(text), F.lit(RUN_PATTERN), F.lit(0))
