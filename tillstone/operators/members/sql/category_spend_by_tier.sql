SELECT membership_tier,
       round(avg(round(spend_grocery * 100))) / 100 AS grocery,
       round(avg(round(spend_meat_seafood * 100))) / 100 AS meat_seafood,
       round(avg(round(spend_electronics * 100))) / 100 AS electronics,
       round(avg(round(spend_household * 100))) / 100 AS household,
       round(avg(round(spend_beverages * 100))) / 100 AS beverages,
       avg(lifetime_spend) AS avg_lifetime_spend
FROM customer_golden_view
GROUP BY membership_tier
