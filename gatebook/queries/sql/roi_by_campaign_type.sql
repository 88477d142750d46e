-- The unrounded return of each campaign type.
SELECT campaign_type, campaign_roi FROM marketing_cards WHERE rolled_up = 1
