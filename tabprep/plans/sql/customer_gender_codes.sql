SELECT customer_id, gender,
       CAST(CASE gender WHEN 'Female' THEN 1 WHEN 'Male' THEN 0 END AS INTEGER) AS is_female
FROM shoppers
