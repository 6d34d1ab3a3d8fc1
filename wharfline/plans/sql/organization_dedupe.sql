-- One organization per standardized identifier: named first, then already standard, then smallest.
WITH o AS (SELECT *, upper(trim(organizationIdentifier)) AS std FROM organizations)
SELECT std AS organizationIdentifier, upper(trim(orgType)) AS orgType, locationIdentifier, name,
       organizationIdentifier AS source_identifier, CAST(count(*) OVER (PARTITION BY std) AS BIGINT) AS copies
FROM o
QUALIFY row_number() OVER (
  PARTITION BY std
  ORDER BY CASE WHEN NULLIF(trim(name), '') IS NOT NULL THEN 0 ELSE 1 END,
           CASE WHEN organizationIdentifier = std THEN 0 ELSE 1 END, organizationIdentifier) = 1
