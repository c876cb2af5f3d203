"""Text Column expressions: tokenising, field splitting, trimming, case.

Splitting follows the JVM ``String.split`` rule used by classic Spark
programs: leading and inner empty fields are kept, trailing empty fields are
dropped. ``F.split`` alone keeps trailing empties, so trailing separators are
removed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to and including U+0020 (controls, tab, space), which the
# classic ``String.trim`` strips from both ends.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends (``F.trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), _EDGE_CONTROLS, "")


def space_tokens(c: Column | str) -> Column:
    """Words of a line split at single U+0020 spaces.

    An empty line gives one empty token, a line of spaces only gives none;
    otherwise trailing spaces are dropped and every single space separates,
    so doubled and leading spaces give empty tokens. Tabs are not separators.
    """
    c = _col(c)
    trimmed = F.rtrim(c)
    return F.when((trimmed == "") & (c != ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def space_fields(c: Column | str) -> Column:
    """Fields of an edge-list line split at single spaces, trailing empty ones dropped; a line of spaces is one empty field."""
    return F.split(F.rtrim(_col(c)), " ", -1)


def comma_fields(c: Column | str) -> Column:
    """Fields of a record line split at every comma.

    Only the first two fields of a record are read, and dropping trailing
    empty fields never changes whether those exist with a usable value, so a
    plain split suffices.
    """
    return F.split(_col(c), ",", -1)


def upper_text(c: Column | str) -> Column:
    """Full Unicode upper-case mapping (``straße`` becomes ``STRASSE``)."""
    return F.upper(_col(c))
