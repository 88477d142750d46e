-- First versions that are not for at least one ticket.
SELECT * EXCLUDE (loaded_at) FROM first_sales WHERE quantity IS NULL OR quantity <= 0
