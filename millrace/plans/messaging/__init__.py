"""Jobs that publish tables to partitioned topics and read them with consumer groups."""

from millrace.plans.messaging.groups import (
    consumer_lag,
    topic_consume,
    topic_consumer_groups,
    topic_publish,
)
from millrace.plans.messaging.tables import topic_replica

__all__ = [
    "consumer_lag",
    "topic_consume",
    "topic_consumer_groups",
    "topic_publish",
    "topic_replica",
]
