"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# to hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space, ideographic space.
UNICODE_WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                      "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                      "\u2028\u2029\u202f\u205f\u3000")


def strip_unicode(c: Column) -> Column:
    """Remove all Unicode white space at both ends (``trim`` only removes spaces).

    ``btrim`` with an explicit character set avoids a regular expression per value.
    """
    return F.btrim(c.cast("string"), F.lit(UNICODE_WHITESPACE))


def clean_text(c: Column) -> Column:
    """Strip Unicode white space at both ends; a blank result becomes NULL."""
    stripped = strip_unicode(c)
    return F.when(stripped != "", stripped)


def title_case(c: Column) -> Column:
    """First letter of each space-separated word upper case, the rest lower."""
    return F.initcap(c)
