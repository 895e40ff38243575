WITH latest AS (
    SELECT store_id, insights FROM ai_executive_insights
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY generated_at DESC, insight_id DESC) = 1
), charts AS (
    SELECT store_id, insights, unnest(range(1, 8))::INT AS position,
           unnest(['01_monthly_revenue.png', '02_category_revenue.png', '03_membership_tiers.png',
                   '04_customer_activity.png', '05_store_performance.png', '06_revenue_concentration.png',
                   '07_seasonality.png']) AS chart_file,
           unnest(['Monthly Revenue Trend', 'Revenue by Category', 'Membership Tier', 'Customer Engagement',
                   'Store Performance', 'Revenue Concentration', 'Seasonality']) AS keyword
    FROM stores LEFT JOIN latest USING (store_id)
), searched AS (
    SELECT *, nullif(regexp_extract(insights, '(?s)Chart Commentary.*?(?i)\*\*' || keyword
                                 || '[^:]*:\*\*[[:space:]]*(.+?)(?:\*\*[A-Z]|\z)', 1), '') AS found
    FROM charts
)
SELECT store_id, position, chart_file,
       EXISTS (FROM report_files WHERE report_files.store_id = searched.store_id AND content IS NOT NULL
                                   AND ends_with(path, '/' || chart_file)) AS available,
       regexp_replace(regexp_replace(found, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '\n+', ' ', 'g') AS commentary
FROM searched
