WITH charts AS (
    SELECT insight_id, insights, unnest(range(1, 8))::INT AS chart_no,
           unnest(['Monthly Revenue Trend', 'Revenue by Category', 'Membership Tier', 'Customer Engagement',
                   'Store Performance', 'Revenue Concentration', 'Seasonality']) AS keyword
    FROM (SELECT DISTINCT * FROM ai_executive_insights)
), searched AS (
    SELECT *, nullif(regexp_extract(insights, '(?s)Chart Commentary.*?(?i)\*\*' || keyword
                                 || '[^:]*:\*\*[[:space:]]*(.+?)(?:\*\*[A-Z]|\z)', 1), '') AS found
    FROM charts
)
SELECT insight_id, chart_no,
       regexp_replace(regexp_replace(found, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '\n+', ' ', 'g') AS commentary
FROM searched
WHERE found IS NOT NULL
