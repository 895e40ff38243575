WITH entries AS (
    SELECT DISTINCT insight_id, store_id, generated_at,
           CASE WHEN json_valid(analysis_data_json) THEN analysis_data_json -> 'executive_summary' END AS summary
    FROM ai_executive_insights
), figures AS (
    SELECT *,
           CASE WHEN json_type(summary, 'total_revenue') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(summary ->> 'total_revenue' AS DOUBLE) END AS total_revenue,
           CASE WHEN json_type(summary, 'at_risk_customers') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(summary ->> 'at_risk_customers' AS BIGINT) END AS at_risk_customers
    FROM entries
)
SELECT insight_id, store_id, total_revenue, at_risk_customers, lag(insight_id) OVER series AS previous_insight_id,
       at_risk_customers - lag(at_risk_customers) OVER series AS at_risk_change
FROM figures
WINDOW series AS (PARTITION BY store_id ORDER BY generated_at, insight_id)
