"""The year and country that the reports cover."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Scope:
    """Filters for event year and drug report country. Vaccine reports are all domestic."""

    year: int = 2018
    country: str = "US"


DEFAULT_SCOPE = Scope()
