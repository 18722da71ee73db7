WITH weeks AS (
    SELECT
        CustCardNumber,
        date_trunc('week', real_day)::DATE AS monday,
        min(monday) OVER (PARTITION BY CustCardNumber) AS cohort
    FROM dated_card_sales
),
cohorts AS (
    SELECT cohort, count(DISTINCT CustCardNumber) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT
    cohort::VARCHAR AS cohort_week, ((monday - cohort) // 7)::INTEGER AS week_no,
    count(DISTINCT CustCardNumber) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort)
GROUP BY cohort_week, week_no, cohort_size
