-- Gate records without a valid sale.
SELECT * EXCLUDE (loaded_at) FROM attendance ANTI JOIN valid_sales USING (transaction_id)
