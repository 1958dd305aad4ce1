WITH sliced AS (
    SELECT fund, tier, unnest([month_label, 'Acumulado']) AS period, brand_model, license_plate
    FROM reported_months
    WHERE fund IN ('FAP', 'DPA')
), slices AS (
    SELECT fund, tier, period, count(DISTINCT license_plate) AS slice_plates FROM sliced GROUP BY ALL
), models AS (
    SELECT fund, tier, period, brand_model, count(DISTINCT license_plate) AS plates FROM sliced GROUP BY ALL
)
SELECT
    fund, tier, period, brand_model,
    (row_number() OVER (PARTITION BY fund, tier, period ORDER BY plates DESC, brand_model))::INT AS model_rank,
    plates,
    slice_plates,
    round_even(plates / slice_plates * 100 * 10, 0) / 10 AS share_pct,
    printf('%.1f%% | %d veíc.', share_pct, plates) AS bar_label
FROM models JOIN slices USING (fund, tier, period)
QUALIFY model_rank <= 10
