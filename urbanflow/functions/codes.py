"""Decoding of coded columns into their labels.

All lookups here are tiny fixed code lists, so they are literal maps folded
into the plan: no join, no shuffle, evaluated inside whole-stage codegen.
Lookups that come from data (zones, ZIPs) are joins; see ``operators.lookups``.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip payment_type codes and their labels, from the trip data dictionary.
PAYMENT_LABELS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown", 6: "Voided trip"}

# Trip RatecodeID codes and their labels, from the trip data dictionary.
RATE_LABELS = {1: "Standard rate", 2: "JFK", 3: "Newark", 4: "Nassau or Westchester", 5: "Negotiated fare",
               6: "Group ride"}

# County names of the five boroughs in the ZIP-county list, and the borough each one is.
COUNTY_BOROUGHS = {"Queens": "Queens", "Kings": "Brooklyn", "Bronx": "Bronx", "New York": "Manhattan",
                   "Richmond": "Staten Island"}

# Location names the weather feed returns that differ from the borough name.
LOCATION_ALIASES = {"Bronx County": "Bronx"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain(*mapping.items())])


def decode(c, mapping: dict, default=None) -> Column:
    """Look ``c`` up in a small literal mapping; a miss or NULL gives ``default``."""
    found = F.try_element_at(literal_map(mapping), _col(c))
    return found if default is None else F.coalesce(found, F.lit(default))


def decode_payment(c="payment_type", default=None) -> Column:
    """Payment code 1-6 to its label; anything else gives ``default`` (NULL)."""
    return decode(c, PAYMENT_LABELS, default)


def decode_rate(c="RatecodeID", default=None) -> Column:
    """Rate code 1-6 to its label; anything else gives ``default`` (NULL)."""
    return decode(c, RATE_LABELS, default)


def county_to_borough(c="county") -> Column:
    """Exact county name (case and spaces matter) to borough; others give NULL."""
    return decode(c, COUNTY_BOROUGHS)


def replace_aliases(c, aliases: dict | None = None) -> Column:
    """Replace known alias values; every other value, NULL included, passes through."""
    aliases = LOCATION_ALIASES if aliases is None else aliases
    return F.coalesce(F.try_element_at(literal_map(aliases), _col(c)), _col(c))
