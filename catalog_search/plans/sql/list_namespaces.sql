-- Top-level namespaces of catalog 'bank'.
SELECT catalog, namespace
FROM catalog_namespaces
WHERE catalog = 'bank' AND parent IS NULL
