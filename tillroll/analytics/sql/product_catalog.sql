WITH keyed AS (
    SELECT *, ltrim(trim(UPCNum, ' '), '0') AS product_key FROM item_rows WHERE product_key <> ''
),
voted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY product_key, UPCNum) AS code_votes,
        count(UPCDesc) OVER (PARTITION BY product_key, UPCDesc) AS description_votes,
        count(DeptNum) OVER (PARTITION BY product_key, DeptNum) AS department_votes,
        count(CategoryNum) OVER (PARTITION BY product_key, CategoryNum) AS category_votes
    FROM keyed
)
SELECT
    product_key,
    first(voted.UPCNum ORDER BY code_votes DESC, voted.UPCNum) AS UPCNum,
    first(voted.UPCDesc ORDER BY description_votes DESC, voted.UPCDesc) AS UPCDesc,
    first(voted.DeptNum ORDER BY department_votes DESC, voted.DeptNum) AS DeptNum,
    first(voted.CategoryNum ORDER BY category_votes DESC, voted.CategoryNum) AS CategoryNum,
    count(DISTINCT voted.UPCNum) AS n_codes, count(DISTINCT site_id) AS n_sites, count(*) AS n_lines,
    min(real_day)::VARCHAR AS first_date, max(real_day)::VARCHAR AS last_date
FROM voted
GROUP BY product_key
