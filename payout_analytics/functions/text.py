"""Text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of every exported field: the Unicode
# White_Space set (tab, LF, VT, FF, CR, space, NEL, no-break space, ogham
# space, en quad through hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space) plus the four
# ASCII information separators that Python's str.strip also removes.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_text(col: Column | str) -> Column:
    """Trim white space from both ends; a blank or null field becomes null.

    ``btrim`` with an explicit character set runs inside whole-stage codegen
    and, unlike plain ``trim``, also removes tabs, newlines and Unicode spaces.
    """
    trimmed = F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))
    return F.nullif(trimmed, F.lit(""))


def normalize_handle(col: Column | str) -> Column:
    """Unicode lower case of a (trimmed) handle: the grain of all analyses.

    Spark lowers with the JVM's full Unicode mapping, so ``İ`` becomes
    ``i̇`` (two code points), exactly as Python's ``str.lower`` does.
    """
    return F.lower(F.col(col) if isinstance(col, str) else col)
