"""The two word definitions used by the text jobs.

* Delimiter words: maximal runs of characters other than space, tab, line
  feed, carriage return and ``. , : ; ! ? * ( ) { } [ ]``. Quotes, hyphens,
  apostrophes, digits, no-break spaces and non-ASCII letters stay inside words.
* ASCII words: maximal runs of ASCII letters, ASCII digits and underscore, so
  ``café`` gives ``caf`` and ``привет`` gives nothing.

Both are JVM regular expressions, so tokenizing stays inside whole-stage code
generation; null text yields no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that separate delimiter words: space, tab, LF, CR and .,:;!?*(){}[]
WORD_DELIMITERS = " \t\n\r.,:;!?*(){}[]"
DELIMITER_RUN = r"[ \t\n\r.,:;!?*(){}\[\]]+"
# One ASCII word: letters, digits and underscore.
ASCII_WORD = r"[A-Za-z0-9_]+"


def delimiter_words(text: Column) -> Column:
    """Array of the delimiter words of ``text`` in order (null for null text)."""
    return F.filter(F.split(text, DELIMITER_RUN), lambda w: F.length(w) > 0)


def ascii_words(text: Column) -> Column:
    """Array of the ASCII words of ``text`` in order (null for null text)."""
    return F.regexp_extract_all(text, F.lit(ASCII_WORD), 0)
