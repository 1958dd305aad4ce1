WITH mix AS (
    SELECT
        fund, month_label, tier,
        count(*) AS asset_months,
        round_even(count(*) / sum(count(*)) OVER (PARTITION BY fund, month_label) * 100 * 10, 0) / 10 AS share_pct
    FROM reported_months
    WHERE fund IN ('FAP', 'DPA')
    GROUP BY fund, month_label, tier
)
SELECT mix.*, asset_months || ' veíc.' AS count_label, printf('%.1f%%', share_pct) AS share_label, month_position
FROM mix JOIN month_calendar USING (month_label)
