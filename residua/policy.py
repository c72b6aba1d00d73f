"""Business configuration for the three workloads."""

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class CachePolicy:
    """Settings for filtering requests, deriving models and selecting cache candidates.

    Attributes:
        system: Include only requests from this origin system.
        status: Include only requests with this final status.
        since: Include only requests created strictly after this timestamp.
        slow_ms: Latency threshold in milliseconds. Requests strictly above it are slow.
        min_requests: Exclusive lower bound on the request count of a hot shape or model.
        min_slow: Exclusive lower bound on the slow request count of a hot shape or model.
        tag_fields: Pairs mapping a tag marker to the raw field a cache needs to serve that tag.
            The first marker that matches a field takes precedence.
        required_fields: Fields included in every cached model.
    """

    system: str = "production_data"
    status: str = "successful"
    since: datetime = datetime(2020, 1, 1)
    slow_ms: float = 20000.0
    min_requests: int = 50
    min_slow: int = 5
    tag_fields: tuple[tuple[str, str], ...] = (
        ("adgroup_tags:", "adgroup_id"),
        ("ad_tags:", "ad_id"),
        ("campaign_tags:", "campaign_id"),
    )
    required_fields: tuple[str, ...] = ("date", "account_id")


DEFAULT_POLICY = CachePolicy()

# (legacy name, current name) pairs for accounts that still use a legacy platform name.
PlatformAliases = tuple[tuple[str, str], ...]
PLATFORM_ALIASES: PlatformAliases = (("facebook_old", "facebook"),)

# Attachment state for an account that is newly linked to a rule.
ACTIVE_STATE = "A"

# CSS class that identifies product links on monitored pages, and the alert subject line.
LINK_CLASS = "look_for_me"
ALERT_SUBJECT = "Eshop ALERT"
