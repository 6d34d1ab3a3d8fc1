-- Silver supply plans: planning cycle dropped, part and location columns renamed.
SELECT partNumber AS product_partNumber, locationIdentifier AS location_locationIdentifier, startDate,
       duration, planParentType, planType, quantity, quantityUnits, source, sourceLink
FROM supply_plans
