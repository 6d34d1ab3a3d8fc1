-- dim_product: silver products numbered 1..N by part number.
SELECT CAST(row_number() OVER (ORDER BY partNumber) AS BIGINT) AS productKey, s.*
FROM (
  SELECT partNumber, productType, categoryCode,
         COALESCE(brandCode, 'Unknown') AS brandCode,
         COALESCE(familyCode, 'Unkown') AS familyCode,
         COALESCE(lineCode, 'Unknown') AS lineCode,
         status, value AS amount, valueCurrency AS currency, defaultQuantityUnits, name, description,
         plannerCode, sourceLink
  FROM products
) s
