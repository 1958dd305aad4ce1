SELECT *
    REPLACE (range_start::DOUBLE AS range_start, range_end::DOUBLE AS range_end, monthly_fee::DOUBLE AS monthly_fee)
FROM parsed_tiers
