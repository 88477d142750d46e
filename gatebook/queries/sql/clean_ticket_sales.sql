-- Filled sales with their channels tidied.
SELECT * EXCLUDE (tidy) REPLACE (
    CASE WHEN lower(tidy) = 'mobile app' THEN 'Mobile App'
         WHEN lower(tidy) IN ('web', 'website') THEN 'Website'
         ELSE tidy END AS purchase_channel
)
FROM (
    SELECT *, trim(regexp_replace(purchase_channel, '[\pZ\t-\r\x85]+', ' ', 'g'), ' ') AS tidy
    FROM filled_sales
)
