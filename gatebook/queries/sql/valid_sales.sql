-- First versions that are for at least one ticket.
SELECT * EXCLUDE (loaded_at) FROM first_sales WHERE quantity > 0
