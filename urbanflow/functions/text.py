"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Upper-case the first letter of each white-space separated word, lower-case the rest.

    ``STATEN ISLAND`` gives ``Staten Island``; spacing is kept as it is and
    applying it twice changes nothing.  Unlike ``initcap``, every white-space
    character (tab, line break) separates words, not only the space.
    """
    # Split after every white-space character, so each piece starts a word (or is a separator).
    parts = F.split(F.lower(_col(c)), r"(?<=\s)", -1)
    return F.array_join(F.transform(parts, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                                              F.substring(w, 2, 1 << 30))), "")


def squeeze_spaces(c) -> Column:
    """Trim white space at both ends and collapse inner runs of spaces to one."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), " +", " ")


def normalize_street(c) -> Column:
    """Street name key: trimmed, single-spaced, upper-case; empty gives NULL."""
    s = F.upper(squeeze_spaces(c))
    return F.when(s != "", s)


def normalize_label(c) -> Column:
    """Category key: white space trimmed at both ends, lower-case; empty gives NULL."""
    s = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.when(s != "", s)
