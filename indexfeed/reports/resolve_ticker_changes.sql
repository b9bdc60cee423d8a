WITH RECURSIVE notices AS (SELECT * FROM ticker_changes WHERE new_code IS NOT NULL),
successors AS (
    SELECT n.change_id AS reached, first(s.change_id ORDER BY s.effective_on, s.change_id DESC) AS successor
    FROM notices n JOIN notices s ON s.old_code = n.new_code AND s.effective_on > n.effective_on
    GROUP BY n.change_id
),
walks (change_id, old_code, reached, hops) AS (
    SELECT change_id, old_code, change_id, 1 FROM notices
    UNION ALL
    SELECT change_id, old_code, successor, hops + 1 FROM walks JOIN successors USING (reached)
)
SELECT w.change_id, w.old_code, n.new_code AS final_code, n.effective_on AS final_on, hops
FROM walks w JOIN notices n ON n.change_id = w.reached
WHERE w.reached NOT IN (SELECT reached FROM successors)
