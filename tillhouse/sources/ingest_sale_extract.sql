WITH fields AS (
    SELECT DISTINCT line_id, branch_code, string_split(raw_line, '|') AS parts,
           try_cast(regexp_extract(parts[1], '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS sale,
           try_cast(regexp_extract(parts[2], '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1)
                    AS DATE) AS sold,
           try_cast(regexp_extract(parts[3], '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS customer,
           try_cast(regexp_extract(parts[4], '^ *0*([0-9]+(\.[0-9]{1,3})?)[0-9]* *$', 1)
                    AS DECIMAL(30, 3)) AS amount
    FROM raw_extract
    WHERE entity = 'sale'
), judged AS (
    SELECT *,
           CASE WHEN len(parts) IS DISTINCT FROM 4 THEN 'malformed'
                WHEN sale IS NULL OR customer IS NULL THEN 'bad_id'
                WHEN (sold >= DATE '0001-01-01') IS NOT TRUE THEN 'bad_date'
                WHEN (amount < 999999999999.995) IS NOT TRUE THEN 'bad_amount'
           END AS fault
    FROM fields
)
SELECT line_id, branch_code,
       coalesce(fault, if(line_id = min(line_id) OVER (PARTITION BY fault, branch_code, sale),
                          'ok', 'duplicate')) AS status,
       CASE WHEN fault IS NULL THEN sale END AS sale_id,
       CASE WHEN fault IS NULL THEN sold END AS sale_date,
       CASE WHEN fault IS NULL THEN customer END AS customer_id,
       CASE WHEN fault IS NULL THEN round(amount, 2)::DECIMAL(14, 2) END AS total_amount
FROM judged
