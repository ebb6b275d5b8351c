"""Jobs for two broker topics: a business profile changelog and business transactions."""

from millrace.plans.business.landing import topic_file_landing, topic_table_sink
from millrace.plans.business.polled import polled_profiles_run
from millrace.plans.business.transactions import (
    business_profiles_table,
    business_transactions_enriched,
    business_transactions_live_join,
    business_transactions_parse,
)

__all__ = [
    "business_profiles_table",
    "business_transactions_enriched",
    "business_transactions_live_join",
    "business_transactions_parse",
    "polled_profiles_run",
    "topic_file_landing",
    "topic_table_sink",
]
