-- Silver products: segment code dropped, value and currency renamed, missing codes defaulted.
SELECT partNumber, productType, categoryCode,
       COALESCE(brandCode, 'Unknown') AS brandCode,
       COALESCE(familyCode, 'Unkown') AS familyCode,
       COALESCE(lineCode, 'Unknown') AS lineCode,
       status, value AS amount, valueCurrency AS currency, defaultQuantityUnits, name, description,
       plannerCode, sourceLink
FROM products
