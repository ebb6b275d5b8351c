SELECT t.*, title, genre, founded_year, contact, revenue
FROM {{business_transactions_parse}} t JOIN {{business_profiles_table}} USING (business_id)
