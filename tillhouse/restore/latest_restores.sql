SELECT (row_number() OVER (ORDER BY id DESC))::INT AS position, *
FROM restore_log
QUALIFY position <= 5
