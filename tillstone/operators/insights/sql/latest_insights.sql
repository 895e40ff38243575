WITH latest AS (
    SELECT * FROM ai_executive_insights
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY generated_at DESC, insight_id DESC) = 1
)
SELECT page.store_id, insight_id, if(insight_id IS NULL, 'N/A', model_used) AS model_used, generated_at,
       if(insight_id IS NULL, 'No AI insights available.', replace(insights, chr(10), '<br>')) AS insights_html
FROM (SELECT store_id FROM stores UNION ALL SELECT NULL) page
LEFT JOIN latest ON page.store_id IS NOT DISTINCT FROM latest.store_id
