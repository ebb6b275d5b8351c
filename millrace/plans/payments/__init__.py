"""Mobile-money payments: ingestion, storage layout and fraud analysis."""

from millrace.plans.payments.exploration import (
    payment_amount_histogram,
    payments_approx_profile,
    payments_correlation,
    payments_describe,
    payments_profile,
    payments_vif_selection,
)
from millrace.plans.payments.fraud import (
    fraud_class_share,
    fraud_rates,
    payment_amount_bins,
    top_payment_accounts,
)
from millrace.plans.payments.intake import (
    payment_timestamps,
    payments_avro_records,
    payments_batch_landing,
    payments_stream_ingest,
)
from millrace.plans.payments.warehouse import (
    fraud_warehouse_run,
    payments_nested,
    payments_partitioned,
)

__all__ = [
    "fraud_class_share",
    "fraud_rates",
    "fraud_warehouse_run",
    "payment_amount_bins",
    "payment_amount_histogram",
    "payment_timestamps",
    "payments_approx_profile",
    "payments_avro_records",
    "payments_batch_landing",
    "payments_correlation",
    "payments_describe",
    "payments_nested",
    "payments_partitioned",
    "payments_profile",
    "payments_stream_ingest",
    "payments_vif_selection",
    "top_payment_accounts",
]
