SELECT * FROM campaign_calls
