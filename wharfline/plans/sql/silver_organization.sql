-- Silver organizations: division dropped.
SELECT organizationIdentifier, orgType, locationIdentifier, name, sourceLink FROM organizations
