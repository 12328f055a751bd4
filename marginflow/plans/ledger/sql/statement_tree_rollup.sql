WITH RECURSIVE nodes AS (
  SELECT code, parent_code, description FROM lookup_sheets WHERE sheet = 'pl_node'
), above (start, node) AS (
  SELECT code, code FROM nodes
  UNION
  SELECT a.start, parent.code
  FROM above a
  JOIN nodes child ON child.code = a.node
  JOIN nodes parent ON parent.code = child.parent_code
), depths AS (
  SELECT start AS node, (count(*) - 1)::INTEGER AS depth FROM above GROUP BY ALL
)
SELECT i.fisc_year, a.node, n.description, d.depth, count(*) AS postings,
       count(DISTINCT i.gl_account) AS accounts, sum(coalesce(i.balance, 0)) AS balance
FROM gl_items i
JOIN lookup_sheets gl ON gl.sheet = 'gl' AND gl.code = i.gl_account
JOIN above a ON a.start = gl.parent_code
JOIN nodes n ON n.code = a.node
JOIN depths d ON d.node = a.node
WHERE i.ledger = '0L' AND i.comp_code = '1215'
GROUP BY ALL
