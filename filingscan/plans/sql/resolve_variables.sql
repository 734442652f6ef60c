WITH names AS (SELECT variable FROM variable_specs UNION SELECT variable FROM ground_truth)
SELECT n.variable,
       CASE WHEN s.variable IS NOT NULL THEN s.query ELSE 'What is the ' || n.variable || '?' END AS query,
       s.sections, s.keywords, s.kind, s.variable IS NOT NULL AS known
FROM names n LEFT JOIN variable_specs s ON s.variable = n.variable
