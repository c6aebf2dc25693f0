"""Word extraction for term counts and lexicon scoring.

Words are maximal runs of Unicode letters and decimal digits in the
lower-cased text.  Combining marks are not letters, so a decomposed accent
splits a word.  (The model's own tokens, split at whitespace, come from
Spark ML's ``Tokenizer``; see :mod:`talkback.operators.features`.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Regular expression of one word: a run of letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(text: Column | str) -> Column:
    """Array of the lower-cased words of ``text``, in order, repeats kept; null for null text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(WORD_PATTERN), 0)
