WITH sales AS (FROM store_sales_monthly),
members AS (SELECT *, DATE '2026-01-31' - last_visit_date AS away FROM customer_golden_view)
SELECT 'load' AS stage, 'store_sales_monthly' AS output_name, count(*) AS item_count FROM sales
UNION ALL SELECT 'load', 'customer_golden_view', count(*) FROM members
UNION ALL SELECT 'analysis', 'exec_summary', 1
UNION ALL SELECT 'analysis', 'store_performance_summary', count(*) FROM (SELECT DISTINCT store_id FROM sales)
UNION ALL SELECT 'analysis', 'category_performance_summary', count(*) FROM (SELECT DISTINCT category FROM sales)
UNION ALL SELECT 'analysis', 'monthly_revenue_trend', count(DISTINCT month) FROM sales
UNION ALL SELECT 'analysis', 'seasonality_index', count(DISTINCT month(month)) FROM sales
UNION ALL SELECT 'analysis', 'customer_tier_summary', count(*) FROM (SELECT DISTINCT membership_tier FROM members)
UNION ALL SELECT 'analysis', 'customer_activity_summary',
                 count(DISTINCT CASE WHEN away <= 30 THEN 1 WHEN away <= 60 THEN 2 WHEN away <= 90 THEN 3 ELSE 4 END)
          FROM members
UNION ALL SELECT 'analysis', 'high_value_at_risk_customers', least(count(*), 20)
          FROM members WHERE away > 60 AND lifetime_spend > 30000
UNION ALL SELECT 'insights', 'ai_executive_insights', 1
UNION ALL SELECT 'charts', 'chart_data', 7
UNION ALL SELECT 'report', 'executive_report', 1
