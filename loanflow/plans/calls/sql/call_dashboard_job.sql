WITH calls AS (FROM campaign_calls) {{charts_of_calls}}
