WITH latest AS (
    SELECT max_by({'id': insight_id, 'model': model_used, 'text': insights}, (generated_at, insight_id)) AS entry
    FROM ai_executive_insights
    WHERE store_id IS NULL
), charts AS (
    SELECT entry, entry.text AS insights, unnest(range(1, 8))::INT AS position,
           unnest(['01_monthly_revenue.png', '02_category_revenue.png', '03_membership_tiers.png',
                   '04_customer_activity.png', '05_store_performance.png', '06_revenue_concentration.png',
                   '07_seasonality.png']) AS chart_file,
           unnest(['Monthly Revenue Trend', 'Revenue by Category', 'Membership Tier', 'Customer Engagement',
                   'Store Performance', 'Revenue Concentration', 'Seasonality']) AS keyword
    FROM latest
), searched AS (
    SELECT *, nullif(regexp_extract(insights, '(?s)Chart Commentary.*?(?i)\*\*' || keyword
                                 || '[^:]*:\*\*[[:space:]]*(.+?)(?:\*\*[A-Z]|\z)', 1), '') AS found
    FROM charts
)
SELECT position, chart_file, entry.id AS insight_id, if(entry.id IS NULL, 'N/A', entry.model) AS model_used,
       base64(content) AS image_base64,
       regexp_replace(regexp_replace(found, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '\n+', ' ', 'g') AS commentary
FROM searched LEFT JOIN report_files ON path = '/reports/' || chart_file
