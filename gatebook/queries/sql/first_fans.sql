-- The earliest loaded record of each fan.
SELECT DISTINCT ON (fan_id) * FROM fans ORDER BY fan_id, loaded_at
