-- The priced asset-months that pass the default filters.
SELECT * FROM priced_months WHERE label_year IS NOT NULL
