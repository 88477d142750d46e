-- Gate records of valid sales.
SELECT * EXCLUDE (loaded_at) FROM attendance SEMI JOIN valid_sales USING (transaction_id)
