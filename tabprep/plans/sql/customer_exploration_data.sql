WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY md5('123:' || CAST(customer_id AS VARCHAR)), customer_id) AS rn,
           count(*) OVER () AS n
    FROM shoppers),
labelled AS (
    SELECT *, CASE WHEN rn <= (2 * n + 9) // 10 THEN 'test'
                   WHEN rn <= (2 * n + 9) // 10 + (3 * (n - (2 * n + 9) // 10) + 9) // 10 THEN 'validate'
                   ELSE 'train' END AS split
    FROM ordered)
SELECT customer_id, gender, age, annual_income, spending_score FROM labelled WHERE split = 'train'
