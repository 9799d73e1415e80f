WITH st AS (SELECT sku, CASE WHEN z OR c THEN 'red' WHEN l OR w THEN 'yellow' ELSE 'green' END AS status FROM lights),
statuses AS (SELECT * FROM (VALUES ('red'), ('yellow'), ('green')) v(status))
SELECT s.status, COUNT(st.sku) AS skus FROM statuses s LEFT JOIN st ON s.status = st.status GROUP BY s.status
