WITH ages AS (
    SELECT label_year, avg(age) AS mean_age, count(age) AS aged_plates
    FROM (SELECT label_year, max(fleet_age) AS age FROM reported_months GROUP BY label_year, license_plate)
    GROUP BY label_year
), figures AS (
    SELECT label_year, HEADLINE_FIGURES FROM reported_months GROUP BY label_year
)
SELECT * EXCLUDE (base_plates) FROM figures JOIN ages USING (label_year)
