"""Severity from the finding id prefix; the risk label is not consulted."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def severity_flags(finding: Column) -> dict[str, Column]:
    """Integer flags ``high``, ``med_low`` and ``gas`` from the upper-cased id.

    ``H-`` is high, ``M-`` or ``L-`` is medium-or-low, ``G-`` is gas; anything
    else (``Q-``, ``H1``, null) sets none of them.
    """
    upper = F.upper(finding)

    def flag(*prefixes: str) -> Column:
        hit = upper.startswith(prefixes[0])
        for prefix in prefixes[1:]:
            hit = hit | upper.startswith(prefix)
        return F.when(hit, 1).otherwise(0).cast("int")

    return {"high": flag("H-"), "med_low": flag("M-", "L-"), "gas": flag("G-")}
