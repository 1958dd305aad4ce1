WITH plates AS (
    SELECT license_plate, regexp_replace(license_plate, '[- ]', '', 'g') AS bare, count(*) AS charges
    FROM cleaned_charges
    GROUP BY license_plate
), canonical AS (
    SELECT
        *,
        bare[:4] || if(bare[5] < 'A', chr(ascii(bare[5]) - ascii('0') + ascii('A')), bare[5]) || bare[6:]
            AS canonical_plate
    FROM plates
    WHERE regexp_full_match(bare, '[A-Z]{3}[0-9][A-Z0-9][0-9]{2}')
)
SELECT
    license_plate,
    canonical_plate,
    count(*) OVER (PARTITION BY canonical_plate) AS spellings,
    charges,
    row_number() OVER (PARTITION BY canonical_plate ORDER BY charges DESC, license_plate) = 1 AS is_main
FROM canonical
QUALIFY spellings > 1
