-- dim_organization: silver organizations numbered 1..N by identifier.
SELECT CAST(row_number() OVER (ORDER BY organizationIdentifier) AS BIGINT) AS organizationKey,
       organizationIdentifier, orgType, locationIdentifier, name, sourceLink
FROM organizations
