-- The exact quotient of two counts or amounts, rounded to at most five places, halves away from
-- zero. A null side or a zero denominator gives null. Cutting the quotient one digit beyond those
-- kept loses nothing that the rounding depends on, where a division of doubles would.
CREATE OR REPLACE TEMPORARY FUNCTION round_ratio(
    numerator DECIMAL(28, 4), denominator DECIMAL(28, 4), places INT
)
RETURNS DOUBLE
RETURN round(
    (
        numerator * CAST(power(10, places + 1) AS DECIMAL(7, 0))
        - numerator * CAST(power(10, places + 1) AS DECIMAL(7, 0)) % nullif(denominator, 0)
    ) / nullif(denominator, 0),
    -1
) / CAST(power(10, places + 1) AS DECIMAL(7, 0))
