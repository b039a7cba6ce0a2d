SELECT * FROM shoppers
WHERE customer_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL
  AND annual_income IS NOT NULL AND spending_score IS NOT NULL
