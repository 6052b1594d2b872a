"""Settings shared by the operators, as frozen dataclasses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Campaign:
    """A retention campaign, named and priced like a row of the scenario table."""

    name: str = "Default"
    cost: float = 5.0
    discount: float = 10.0
    lift: float = 0.2
    response: float = 0.3


DEFAULT_CAMPAIGN = Campaign()
#: customer lifetime value used when pricing campaigns
DEFAULT_LTV = 300.0
#: inactivity gap that ends a browsing session, in minutes
SESSION_TIMEOUT_MINUTES = 30
