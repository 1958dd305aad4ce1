-- Every charge with the fund under which its asset-month is reported.
SELECT *, arg_min(fund, row_seq) OVER (PARTITION BY month_label, license_plate) AS reported_fund FROM cleaned_charges
