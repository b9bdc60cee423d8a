WITH shares AS {position_shares},
sizes AS (SELECT index_code AS parent_code, snapshot_date, count(*) AS parent_count FROM shares GROUP BY ALL)
SELECT c.index_code, c.snapshot_date, d.parent_code, count(*) AS holding_count, parent_count,
       count(p.share) AS common_count, sum(least(c.share, coalesce(p.share, 0))) AS overlap
FROM shares c
JOIN index_definitions d ON d.index_code = c.index_code
JOIN sizes s ON s.parent_code = d.parent_code AND s.snapshot_date = c.snapshot_date
LEFT JOIN shares p ON p.index_code = d.parent_code AND p.snapshot_date = c.snapshot_date AND p.symbol = c.symbol
GROUP BY ALL
