-- Order count and exact total value per creation month and currency.
SELECT strftime(createdDate, '%Y-%m') AS month, orderValueCurrency, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(totalValue) AS DECIMAL(38,10)) AS total_value
FROM purchase_orders WHERE createdDate IS NOT NULL GROUP BY ALL
