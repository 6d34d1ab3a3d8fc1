-- Organization text trimmed, blanks defaulted to 'UNKNOWN'.
SELECT organizationIdentifier AS source_identifier, trim(organizationIdentifier) AS organizationIdentifier,
       COALESCE(NULLIF(trim(orgType), ''), 'UNKNOWN') AS orgType, COALESCE(NULLIF(trim(locationIdentifier), ''), 'UNKNOWN') AS locationIdentifier, COALESCE(NULLIF(trim(name), ''), 'UNKNOWN') AS name, COALESCE(NULLIF(trim(division), ''), 'UNKNOWN') AS division, sourceLink
FROM organizations
