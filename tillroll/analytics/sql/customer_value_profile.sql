SELECT
    CustCardNumber, count(*) AS n_docs, count(DISTINCT site_id) AS n_sites,
    min(real_day)::VARCHAR AS first_date, max(real_day)::VARCHAR AS last_date,
    (max(max(real_day)) OVER () - max(real_day))::INTEGER AS recency_days,
    round(coalesce(sum(Total), 0), 2) AS Spend,
    first(site_id ORDER BY docs_at_site DESC, site_id) AS home_site
FROM (SELECT *, count(*) OVER (PARTITION BY CustCardNumber, site_id) AS docs_at_site FROM dated_card_sales)
GROUP BY CustCardNumber
