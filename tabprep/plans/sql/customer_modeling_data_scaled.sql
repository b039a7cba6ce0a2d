WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY md5('123:' || CAST(customer_id AS VARCHAR)), customer_id) AS rn,
           count(*) OVER () AS n
    FROM shoppers),
labelled AS (
    SELECT *, CASE WHEN rn <= (2 * n + 9) // 10 THEN 'test'
                   WHEN rn <= (2 * n + 9) // 10 + (3 * (n - (2 * n + 9) // 10) + 9) // 10 THEN 'validate'
                   ELSE 'train' END AS split
    FROM ordered),
f AS (SELECT min(age) AS age_lo, max(age) AS age_hi, min(spending_score) AS spending_score_lo, max(spending_score) AS spending_score_hi, min(annual_income) AS annual_income_lo, max(annual_income) AS annual_income_hi FROM labelled WHERE split = 'train')
SELECT customer_id, coalesce(gender = 'Female', false) AS is_female,
       (age - f.age_lo) / CAST(CASE WHEN f.age_hi = f.age_lo THEN 1 ELSE f.age_hi - f.age_lo END AS DOUBLE) AS age,
       (annual_income - f.annual_income_lo) / CAST(CASE WHEN f.annual_income_hi = f.annual_income_lo THEN 1 ELSE f.annual_income_hi - f.annual_income_lo END AS DOUBLE) AS annual_income,
       (spending_score - f.spending_score_lo) / CAST(CASE WHEN f.spending_score_hi = f.spending_score_lo THEN 1 ELSE f.spending_score_hi - f.spending_score_lo END AS DOUBLE) AS spending_score,
       split
FROM labelled, f
