WITH kinds AS (
    SELECT
        equipment_value AS worth,
        sign(0 - current_payment) AS if_free,
        sign(80 - current_payment) AS if_low,
        sign(350 - current_payment) AS if_high,
        count(*) AS n
    FROM reported_months
    GROUP BY ALL
), swept AS (
    SELECT
        threshold,
        n,
        CASE WHEN worth <= 0 THEN 0 WHEN worth <= threshold THEN 80 ELSE 350 END AS fee,
        CASE fee WHEN 0 THEN if_free WHEN 80 THEN if_low ELSE if_high END AS direction
    FROM generate_series(1000, 1000000, 1000) edges (threshold) LEFT JOIN kinds ON true
)
SELECT
    threshold,
    coalesce(sum(n) FILTER (fee = 80), 0)::BIGINT AS low_rows,
    coalesce(sum(n) FILTER (fee = 350), 0)::BIGINT AS high_rows,
    coalesce(sum(n * fee), 0)::DOUBLE AS simulated_total,
    coalesce(sum(n) FILTER (direction < 0), 0)::BIGINT AS cheaper,
    coalesce(sum(n) FILTER (direction > 0), 0)::BIGINT AS dearer
FROM swept
GROUP BY threshold
