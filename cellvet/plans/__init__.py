"""Plans: campaigns (declared rule sets) and the boolean Columns they compile to."""

from cellvet.plans.campaign import (
    Campaign,
    Check,
    CampaignError,
    campaign_files,
    campaign_problems,
    campaign_rules,
    load_campaign,
    load_campaigns,
    valid_campaign_paths,
)
from cellvet.plans.checks import check_column, fields_of

__all__ = [
    "Campaign",
    "CampaignError",
    "Check",
    "campaign_files",
    "campaign_problems",
    "campaign_rules",
    "check_column",
    "fields_of",
    "load_campaign",
    "load_campaigns",
    "valid_campaign_paths",
]
