SELECT region_code, {{region_measures}}
FROM ({{cleaned_applications}})
GROUP BY region_code
