WITH fields AS (
    SELECT DISTINCT line_id, branch_code, regexp_matches(raw_line, '(?s)\|.*\|') AS well_formed,
           regexp_extract(raw_line, '^ *([0-9]{1,18}) *\|', 1) AS id,
           regexp_extract(raw_line, '(?s)^[^|]*\|(.*)\|[^|]*$', 1) AS name,
           regexp_extract(raw_line, '\| *0*([0-9]+(\.[0-9]{1,3})?)[0-9]* *$', 1) AS price
    FROM raw_extract
    WHERE entity = 'product'
)
SELECT line_id, branch_code,
       CASE WHEN well_formed IS NOT TRUE THEN 'malformed'
            WHEN id = '' THEN 'bad_id'
            WHEN (try_cast(price AS DECIMAL(30, 3)) < 9999999999.995) IS NOT TRUE THEN 'bad_price'
            ELSE 'ok'
       END AS status,
       CASE WHEN status = 'ok' THEN id::BIGINT END AS product_id,
       CASE WHEN status = 'ok' THEN name END AS product_name,
       CASE WHEN status = 'ok' THEN round(price::DECIMAL(30, 3), 2)::DECIMAL(12, 2) END
           AS list_price
FROM fields
