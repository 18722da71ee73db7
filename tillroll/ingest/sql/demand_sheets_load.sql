WITH lines AS (
    SELECT sheet_id, site_id, unnest(texts) AS line, generate_subscripts(texts, 1)::INTEGER AS line_no
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM demand_sheets)
),
cut AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written
    FROM lines
    WHERE line_no > 1 AND line <> ''
),
judged AS (
    SELECT
        sheet_id, line_no, site_id,
        [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN written] AS fields,
        CASE
            WHEN len(written) <> 5 OR array_to_string(written, ',') <> line THEN 'field_count'
            WHEN list_contains(fields, '') THEN 'missing'
            WHEN NOT regexp_full_match(fields[2], '-?\d+(\.\d+)?') OR NOT list_bool_and([
                regexp_full_match(f, '-?\d+') AND try_cast(f AS INTEGER) IS NOT NULL
                FOR f IN [fields[1], fields[3], fields[5]]
            ]) THEN 'bad_number'
            ELSE 'accepted'
        END AS status
    FROM cut
)
SELECT
    sheet_id, line_no, site_id, status,
    good[1]::INTEGER AS QtySold, good[2]::DOUBLE AS Discount, good[3]::INTEGER AS TotCustCount,
    good[4] AS "Day", good[5]::INTEGER AS IndoorCustCount
FROM (SELECT *, CASE WHEN status = 'accepted' THEN fields END AS good FROM judged)
