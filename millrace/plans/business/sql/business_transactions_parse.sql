SELECT * EXCLUDE sent_at FROM {{sent_transactions}}
