SELECT * FROM customer_golden_view
