-- Every part ranked by its distinct order lines; A up to 80% of all lines, B up to 95%.
WITH l AS (
  SELECT partNumber, count(*) AS n FROM (SELECT DISTINCT orderIdentifier, lineNumber, partNumber FROM order_products) GROUP BY ALL
),
p AS (SELECT partNumber, coalesce(n, 0) AS order_lines FROM products LEFT JOIN l USING (partNumber)),
r AS (
  SELECT *, row_number() OVER w AS rank, sum(order_lines) OVER (w ROWS UNBOUNDED PRECEDING) AS through, sum(order_lines) OVER () AS total
  FROM p WINDOW w AS (ORDER BY order_lines DESC, partNumber)
)
SELECT partNumber, order_lines, rank, CASE WHEN total > 0 THEN through / total END AS cumulative_share,
       CASE WHEN 100 * (through - order_lines) < 80 * total THEN 'A' WHEN 100 * (through - order_lines) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM r
