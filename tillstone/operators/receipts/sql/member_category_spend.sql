SELECT customer_id,
       sum(if(category = 'Grocery', spent, 0))::DOUBLE AS spend_grocery,
       sum(if(category = 'Fresh Produce', spent, 0))::DOUBLE AS spend_fresh_produce,
       sum(if(category = 'Meat & Seafood', spent, 0))::DOUBLE AS spend_meat_seafood,
       sum(if(category = 'Bakery', spent, 0))::DOUBLE AS spend_bakery,
       sum(if(category = 'Frozen Foods', spent, 0))::DOUBLE AS spend_frozen_foods,
       sum(if(category = 'Beverages', spent, 0))::DOUBLE AS spend_beverages,
       sum(if(category = 'Household', spent, 0))::DOUBLE AS spend_household,
       sum(if(category = 'Electronics', spent, 0))::DOUBLE AS spend_electronics,
       sum(if(category = 'Health & Beauty', spent, 0))::DOUBLE AS spend_health_beauty,
       sum(if(category = 'Home & Garden', spent, 0))::DOUBLE AS spend_home_garden,
       sum(if(category = 'Apparel', spent, 0))::DOUBLE AS spend_apparel,
       sum(if(category = 'Gas Station', spent, 0))::DOUBLE AS spend_gas_station,
       sum(if(category IN ('Grocery', 'Fresh Produce', 'Meat & Seafood', 'Bakery', 'Frozen Foods', 'Beverages',
                           'Household', 'Electronics', 'Health & Beauty', 'Home & Garden', 'Apparel', 'Gas Station'),
              0, spent))::DOUBLE AS spend_other,
       sum(spent)::DOUBLE AS total_spend
FROM (SELECT DISTINCT *, coalesce(amount, 0)::DECIMAL(18, 2) AS spent FROM receipt_lines)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
