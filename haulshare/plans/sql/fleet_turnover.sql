WITH present AS (
    SELECT DISTINCT license_plate, month_start
    FROM cleaned_charges JOIN month_calendar USING (month_label)
    WHERE month_start IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM present
), moves AS (
    SELECT
        coalesce(this.month_start, (last.month_start + INTERVAL 1 MONTH)::DATE) AS month_start,
        this.license_plate IS NOT NULL AS is_active,
        last.license_plate IS NOT NULL AS was_active,
        this.month_start = min(this.month_start) OVER (PARTITION BY this.license_plate) AS is_new
    FROM present this
    FULL JOIN present last
        ON last.license_plate = this.license_plate AND last.month_start + INTERVAL 1 MONTH = this.month_start
)
SELECT
    month_start,
    count(*) FILTER (is_active) AS active,
    count(*) FILTER (is_new) AS joined,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned,
    count(*) FILTER (was_active AND NOT is_active) AS dropped
FROM months LEFT JOIN moves USING (month_start)
GROUP BY month_start
