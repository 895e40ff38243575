WITH trading AS (
    SELECT store_id, sum(revenue::DECIMAL(18, 2))::DOUBLE AS revenue, count(DISTINCT month) AS months
    FROM store_sales_monthly
    GROUP BY store_id
), base AS (
    SELECT home_club_id AS store_id,
           count(*) AS everyone,
           sum(lifetime_spend::DECIMAL(18, 2))::DOUBLE AS spend,
           count(*) FILTER (DATE '2026-01-31' - last_visit_date > 90) AS away,
           sum(lifetime_spend::DECIMAL(18, 2)) FILTER (DATE '2026-01-31' - last_visit_date > 90)::DOUBLE AS away_spend
    FROM customer_golden_view
    GROUP BY home_club_id
)
SELECT store_id, region,
       coalesce(revenue, 0) AS total_revenue,
       coalesce(months, 0) AS trading_months,
       total_revenue / months / nullif(square_footage, 0) AS monthly_revenue_per_sqft,
       (rank() OVER (PARTITION BY region ORDER BY total_revenue DESC))::INT AS region_rank,
       coalesce(everyone, 0) AS members,
       coalesce(spend, 0) AS member_value,
       coalesce(away, 0) AS at_risk_members,
       coalesce(away_spend, 0) AS value_at_risk
FROM stores LEFT JOIN trading USING (store_id) LEFT JOIN base USING (store_id)
