-- Per part: its orders, their vendors, and the share of the vendor with most of them.
WITH o AS (
  SELECT orderIdentifier, upper(trim(vendorOrganizationIdentifier, E' \t\n\x0b\x0c\r ')) AS vendor FROM purchase_orders
),
n AS (
  SELECT partNumber, vendor, count(DISTINCT orderIdentifier) AS n
  FROM order_products JOIN o USING (orderIdentifier) WHERE vendor <> '' AND partNumber IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY partNumber ORDER BY n DESC, vendor) AS place FROM n)
SELECT partNumber, CAST(sum(n) AS BIGINT) AS orders, count(*) AS vendors, max(vendor) FILTER (place = 1) AS top_vendor,
       max(n) / sum(n) AS top_vendor_share
FROM r GROUP BY partNumber
