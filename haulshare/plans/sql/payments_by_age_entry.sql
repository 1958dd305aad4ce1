SELECT age_bucket, entry_type, sum(current_payment)::DOUBLE AS payment_total
FROM reported_months
WHERE fleet_age IS NOT NULL
GROUP BY ALL
