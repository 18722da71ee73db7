WITH trade AS (
    SELECT site_id, real_day, count(*) AS n, sum(count(*)) OVER (PARTITION BY site_id) AS of_site
    FROM dated_product_sales
    GROUP BY site_id, real_day
),
spells AS (
    SELECT
        site_id, UPCNum, real_day AS last_day,
        lead(real_day) OVER (PARTITION BY site_id, UPCNum ORDER BY real_day) AS next_day,
        sum(count(*)) OVER (PARTITION BY site_id, UPCNum) AS of_product
    FROM dated_product_sales
    GROUP BY site_id, UPCNum, real_day
)
SELECT
    site_id, UPCNum, last_day::VARCHAR AS last_date, next_day::VARCHAR AS next_date,
    sum(n) / of_site * of_product AS expected_lines
FROM spells JOIN trade USING (site_id)
WHERE real_day > last_day AND (real_day < next_day OR next_day IS NULL)
GROUP BY site_id, UPCNum, last_day, next_day, of_site, of_product
HAVING expected_lines >= 7
