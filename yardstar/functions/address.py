"""City and state of a yard, taken from its free-text address.

An address that looks like ``street, city - state`` (SQL pattern
``'%, % - %'``) yields the first '-'-separated field of its second
','-separated field as the city, and the second '-'-separated field of the
whole address as the state, both untrimmed and cut to the column lengths.
Any other address, or none, yields NULL for both. A street number or a
hyphenated street name shifts the fields; that behaviour is kept as is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_PATTERN = "%, % - %"
CITY_LENGTH = 100
STATE_LENGTH = 50


def _matches(address: Column) -> Column:
    return address.isNotNull() & address.like(ADDRESS_PATTERN)


def yard_city(address: Column) -> Column:
    second = F.split_part(address, F.lit(","), F.lit(2))
    city = F.split_part(second, F.lit("-"), F.lit(1))
    return F.when(_matches(address), F.substring(city, 1, CITY_LENGTH))


def yard_state(address: Column) -> Column:
    state = F.split_part(address, F.lit("-"), F.lit(2))
    return F.when(_matches(address), F.substring(state, 1, STATE_LENGTH))
