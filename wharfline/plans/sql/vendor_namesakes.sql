-- Names held by two or more distinct standardized organization identifiers.
SELECT upper(NULLIF(trim(name), '')) AS name, CAST(count(DISTINCT upper(trim(organizationIdentifier))) AS BIGINT) AS organizations,
       CAST(count(DISTINCT upper(trim(orgType))) AS BIGINT) AS org_types
FROM organizations WHERE NULLIF(trim(name), '') IS NOT NULL GROUP BY 1
HAVING count(DISTINCT upper(trim(organizationIdentifier))) >= 2
