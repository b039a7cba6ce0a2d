WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY md5('123:' || CAST(customer_id AS VARCHAR)), customer_id) AS rn,
           count(*) OVER () AS n
    FROM shoppers),
labelled AS (
    SELECT *, CASE WHEN rn <= (2 * n + 9) // 10 THEN 'test'
                   WHEN rn <= (2 * n + 9) // 10 + (3 * (n - (2 * n + 9) // 10) + 9) // 10 THEN 'validate'
                   ELSE 'train' END AS split
    FROM ordered),
t AS (SELECT * FROM labelled WHERE split = 'train')
SELECT 'age' AS "column", CAST(min(age) AS DOUBLE) AS min, CAST(max(age) AS DOUBLE) AS max FROM t
UNION ALL SELECT 'spending_score', min(spending_score), max(spending_score) FROM t
UNION ALL SELECT 'annual_income', min(annual_income), max(annual_income) FROM t
