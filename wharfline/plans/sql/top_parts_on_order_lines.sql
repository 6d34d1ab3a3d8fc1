-- The 20 parts on most order lines, ties by part number.
SELECT partNumber, CAST(count(*) AS BIGINT) AS line_count FROM order_products WHERE partNumber IS NOT NULL
GROUP BY partNumber ORDER BY line_count DESC, partNumber LIMIT 20
