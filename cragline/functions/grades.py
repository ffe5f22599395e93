"""Grade text: grading system and base difficulty.

Grades come as free text: ``5.10a``, ``5.11c R``, ``V3-4``, ``WI4 M5``,
``V-easy``. The system is read from the prefix after trimming spaces, and the
base difficulty is the run of digits that follows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix patterns of the recognised systems, tried in this order:
# Yosemite decimal ("5." then digits), boulder ("V" then digits),
# water ice ("WI" then digits). Case-sensitive.
SYSTEM_PATTERNS = [("yds", r"^5\.([0-9]+)"), ("v", r"^V([0-9]+)"), ("wi", r"^WI([0-9]+)")]


def grade_system(rating: Column) -> Column:
    text = F.trim(rating)
    expr = F.lit("other")
    for name, pattern in reversed(SYSTEM_PATTERNS):
        expr = F.when(text.rlike(pattern), F.lit(name)).otherwise(expr)
    return expr


def grade_difficulty(rating: Column) -> Column:
    text = F.trim(rating)
    expr = F.lit(None).cast("int")
    for _, pattern in reversed(SYSTEM_PATTERNS):
        digits = F.regexp_extract(text, pattern, 1)
        expr = F.when(text.rlike(pattern), digits.try_cast("int")).otherwise(expr)
    return expr
