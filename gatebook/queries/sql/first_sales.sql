-- The earliest loaded version of each transaction.
SELECT DISTINCT ON (transaction_id) * FROM ticket_sales ORDER BY transaction_id, loaded_at
