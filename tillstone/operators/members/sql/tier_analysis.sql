SELECT membership_tier,
       count(*) AS customer_count,
       100 * count(*) / (sum(count(*)) OVER ())::DOUBLE AS pct_of_customers,
       sum(lifetime_spend::DECIMAL(18, 2))::DOUBLE AS total_spend,
       100 * total_spend / nullif(sum(sum(lifetime_spend::DECIMAL(18, 2))) OVER (), 0) AS pct_of_revenue,
       avg(lifetime_spend) AS avg_lifetime_spend,
       avg(total_visits) AS avg_visits,
       avg(avg_basket_size) AS avg_basket
FROM customer_golden_view
GROUP BY membership_tier
