WITH members AS (
    SELECT
        month_label, license_plate, fund, equipment_value,
        (greatest(equipment_value, 0) * 1000000)::HUGEINT AS weight,
        round(sum(current_payment) OVER pool * 100)::HUGEINT AS pool_cents,
        sum((greatest(equipment_value, 0) * 1000000)::HUGEINT) OVER pool AS pool_weight
    FROM reported_months
    WHERE fund IN ('FAP', 'DPA')
    WINDOW pool AS (PARTITION BY fund, month_label)
), shares AS (
    SELECT *, pool_cents * weight // pool_weight AS cents, pool_cents * weight % pool_weight AS remainder
    FROM members
    WHERE weight > 0 AND pool_cents > 0
)
SELECT
    month_label, license_plate, fund,
    equipment_value::DOUBLE AS equipment_value,
    (cents + if(
        row_number() OVER (PARTITION BY fund, month_label ORDER BY remainder DESC, license_plate)
            <= pool_cents - sum(cents) OVER (PARTITION BY fund, month_label),
        1, 0
    ))::BIGINT AS allocated_cents
FROM shares
