-- Namespaces of 'bank' reachable from a top-level one through parent links.
WITH RECURSIVE ns AS (
  SELECT namespace, parent FROM catalog_namespaces WHERE catalog = 'bank'
), walk(namespace, root, depth) AS (
  SELECT namespace, namespace, 1 FROM ns WHERE parent IS NULL
  UNION ALL
  SELECT c.namespace, w.root, w.depth + 1 FROM ns c JOIN walk w ON c.parent = w.namespace
  WHERE w.depth < 1000
)
SELECT namespace, min(root) AS root, min(depth)::INTEGER AS depth FROM walk GROUP BY namespace
