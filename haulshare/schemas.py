"""Input table schemas. Spreadsheet cells are typed as strings regardless of their content."""

SCHEMAS = {
    "charge_ledger": (
        "row_seq bigint, month_label string, month_date date, license_plate string, transaction_amount string, "
        "equipment_value string, equipment_type string, equipment_brand string, equipment_model string, "
        "manufacture_year string, model_year string, entry_type string, fund string, posted_at timestamp"
    ),
    "registry_sheets": (
        "sheet_id bigint, file_path string, sheet_name string, headers array<string>, modified_at timestamp"
    ),
    "registry_rows": "sheet_id bigint, row_no bigint, cells array<string>",
    "source_files": "file_path string, modified_at timestamp, file_bytes binary",
    "tariff_tiers": (
        "tier_seq bigint, scenario string, tier_label string, range_start string, range_end string, monthly_fee string"
    ),
    "filter_rules": (
        "rule_id bigint, view_name string, field_name string, op_name string, selected array<string>, "
        "search_text string"
    ),
    "cost_inputs": "month_label string, tractor_count bigint, shared_cost double, participation double",
}
