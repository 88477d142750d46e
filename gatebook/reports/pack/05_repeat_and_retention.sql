-- How many non-member buyers come back: for another game, and in the season's second half.
WITH counts AS (
    SELECT
        count(*) AS non_member_buyers,
        count_if(games_purchased >= 2) AS repeat_buyers,
        count_if(bought_first_half = 1) AS first_half_buyers,
        count_if(bought_first_half = 1 AND bought_second_half = 1) AS retained
    FROM fan_segments
    WHERE games_purchased > 0 AND segment != 'Season Ticket Member'
)

SELECT
    non_member_buyers,
    repeat_buyers,
    round_ratio(100 * repeat_buyers, non_member_buyers, 1) AS repeat_purchase_rate_pct,
    first_half_buyers,
    retained,
    round_ratio(100 * retained, first_half_buyers, 1) AS retention_rate_pct
FROM counts
