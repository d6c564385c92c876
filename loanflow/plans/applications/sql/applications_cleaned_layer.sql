SELECT * FROM ({{cleaned_applications}})
