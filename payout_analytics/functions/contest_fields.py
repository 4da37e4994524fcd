"""Fields parsed from the contest export: prize pool and repository slug."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first '$' directly followed by a digit run (commas allowed) and an
# optional fraction.  '$50k' reads as 50: the suffix is not a multiplier.
POOL_PATTERN = r"\$([0-9][0-9,]*(?:\.[0-9]+)?)"

DEFAULT_REPO_ORG = "auditrealm"


def extract_pool_usd(amount: Column) -> Column:
    """USD prize pool from free text such as ``$50,000 USDC``; null when absent."""
    digits = F.regexp_extract(amount, POOL_PATTERN, 1)
    return F.when(digits != "", F.regexp_replace(digits, ",", "").try_cast("double"))


def repo_slug(repo: Column, org: str = DEFAULT_REPO_ORG) -> Column:
    """Repository name of a contest.

    The path segment after ``github.com/<org>/`` (any case) up to ``/``, ``#``
    or ``?``; otherwise the last non-empty ``/``-separated segment; null if
    there is none.
    """
    org_pattern = r"(?i)github\.com/" + re.escape(org).replace("/", r"\/") + r"/([^/#?]+)"
    in_org = F.regexp_extract(repo, org_pattern, 1)
    last = F.substring_index(F.regexp_replace(repo, "/+$", ""), "/", -1)
    return F.coalesce(F.when(in_org != "", in_org), F.when(last != "", last))
