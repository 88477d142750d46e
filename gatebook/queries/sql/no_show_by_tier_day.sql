-- The ticket-weighted no-show rate by tier and day type.
SELECT opponent_tier, day_type, no_show_rate FROM ticketing_cards WHERE rolled_up = 1
