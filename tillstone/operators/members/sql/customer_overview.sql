SELECT count(*) AS total_customers,
       sum(lifetime_spend::DECIMAL(18, 2))::DOUBLE AS total_lifetime_spend,
       avg(lifetime_spend) AS avg_lifetime_spend,
       avg(total_visits) AS avg_visits,
       avg(avg_basket_size) AS avg_basket
FROM customer_golden_view
