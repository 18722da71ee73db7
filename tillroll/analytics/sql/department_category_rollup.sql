SELECT
    (3 - bit_count(grouping(site_id, DeptNum, CategoryNum)))::INTEGER AS depth, site_id, DeptNum, CategoryNum,
    count(*) AS n_lines, count(DISTINCT doc_id) AS n_docs, sum(Qty) AS Qty, round(sum(LineTot), 2) AS Amount
FROM item_rows
WHERE is_sale
GROUP BY ROLLUP (site_id, DeptNum, CategoryNum)
