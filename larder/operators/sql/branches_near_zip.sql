-- Branches whose ZIP starts with 6061 (near 60615).
SELECT id, name, address, zipcode FROM catalog_branches WHERE starts_with(zipcode, '6061')
