"""Load parameters the warehouse needs and the feeds do not carry."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Company whose fleet is "own" (Propria); every other company's is "Externa".
HOME_COMPANY = "Empresa Galeao"

# Clock of a load: every "now" of the operational schema is replaced by this
# fixed instant so a load is repeatable.
AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)

# Calendar dimension bounds (inclusive).
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

FLEET_OWN = "Propria"
FLEET_PARTNER = "Externa"


@dataclass(frozen=True)
class LoadSettings:
    """Parameters of one warehouse load."""

    as_of: dt.datetime = AS_OF
    home_company: str = HOME_COMPANY
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END


DEFAULT_SETTINGS = LoadSettings()
