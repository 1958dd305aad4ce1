WITH named AS (
    SELECT DISTINCT
        file_path,
        string_split(file_path, '/')[-1] AS file_name,
        len(string_split(file_path, '/')) AS depth,
        octet_length(file_bytes) AS size_bytes
    FROM source_files
)
SELECT
    file_path,
    CASE
        WHEN depth = 1 AND file_path GLOB '*Base_Veiculos_Unificada*.xlsx' THEN 'registry'
        WHEN depth = 2 AND file_path GLOB 'backup_unused*/*_Base_Veiculos_Unificada.xlsx' THEN 'registry'
        WHEN file_name GLOB '*RELATÓRIO DE VEÍCULOS ATIVOS*.xlsx' THEN 'registry'
        WHEN file_name GLOB '*Rateios_Consolidado*.csv' THEN 'ledger_csv'
        WHEN file_name GLOB '*Rateios_Consolidado*.xlsx' THEN 'ledger_workbook'
        ELSE 'ignored'
    END AS role,
    size_bytes
FROM named
