SELECT
    month_label, license_plate, tier, current_payment,
    (SELECT lower_fence_of(current_payment) FROM reprice_export) AS lower_fence,
    (SELECT upper_fence_of(current_payment) FROM reprice_export) AS upper_fence
FROM reprice_export
WHERE current_payment NOT BETWEEN lower_fence AND upper_fence
