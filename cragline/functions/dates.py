"""Parsing the forum export's date text into calendar months.

Post dates come in three forms, and join dates in one:

* ``Mon D, YYYY``            e.g. ``Apr 10, 2015``
* ``YYYY-MM-DD HH:MM``        e.g. ``2015-04-10 18:05``
* ``Mon D, YYYY · hh:mmam``  e.g. ``Apr 10, 2015 · 06:05pm``
* join date ``Mon YYYY``      e.g. ``Jan 2011``

Text in no such form gives null. Matching is done with regular expressions
on the JVM (no Python per row), and the month name is looked up in a literal
map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_MON = "(" + "|".join(MONTH_ABBREVIATIONS) + ")"
_DAY = "(0?[1-9]|[12][0-9]|3[01])"
_TIME12 = "(0?[1-9]|1[0-2]):[0-5][0-9](am|pm)"
MONTH_DAY_YEAR = rf"^{_MON} {_DAY}, ([0-9]{{4}})( · {_TIME12})?$"
ISO_MINUTES = r"^([0-9]{4})-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]$"
MONTH_YEAR = rf"^{_MON} ([0-9]{{4}})$"


def _month_number(abbrev: Column) -> Column:
    months = F.create_map(
        *[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(f"{i + 1:02d}"))]
    )
    return months[abbrev]


def post_month(post_date: Column) -> Column:
    """'YYYY-MM' of a post date in any of the three forms, else null."""
    named = F.concat(
        F.regexp_extract(post_date, MONTH_DAY_YEAR, 3),
        F.lit("-"),
        _month_number(F.regexp_extract(post_date, MONTH_DAY_YEAR, 1)),
    )
    iso = F.concat(
        F.regexp_extract(post_date, ISO_MINUTES, 1), F.lit("-"), F.regexp_extract(post_date, ISO_MINUTES, 2)
    )
    return F.when(post_date.rlike(MONTH_DAY_YEAR), named).when(post_date.rlike(ISO_MINUTES), iso)


def join_month(join_date: Column) -> Column:
    """'YYYY-MM' of a join date written 'Mon YYYY', else null."""
    text = F.concat(
        F.regexp_extract(join_date, MONTH_YEAR, 2),
        F.lit("-"),
        _month_number(F.regexp_extract(join_date, MONTH_YEAR, 1)),
    )
    return F.when(join_date.rlike(MONTH_YEAR), text)
