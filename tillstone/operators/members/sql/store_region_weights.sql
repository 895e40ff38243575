SELECT store_id, region,
       CASE region WHEN 'Northeast' THEN 0.40 WHEN 'Mid-Atlantic' THEN 0.25 WHEN 'Southeast' THEN 0.25
                   WHEN 'Midwest' THEN 0.10 ELSE 0 END::DOUBLE AS region_weight,
       region_weight / nullif(sum(region_weight) OVER (), 0) AS weight
FROM stores
