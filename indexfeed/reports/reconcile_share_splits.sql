WITH codes AS MATERIALIZED {security_codes},
splits AS MATERIALIZED {announced_splits},
matches AS MATERIALIZED (
    SELECT c.security, snapshot_date, median_ratio, effective_on
    FROM {share_split_candidates} JOIN codes c ON code = symbol AND day = snapshot_date
    LEFT JOIN splits s ON s.security = c.security AND snapshot_date - effective_on BETWEEN 0 AND 14
    WHERE 2 * jump_count > step_count
    QUALIFY row_number() OVER (PARTITION BY symbol, snapshot_date ORDER BY effective_on DESC) = 1
),
stays AS MATERIALIZED (
    SELECT index_code, security, min(snapshot_date) AS first, max(snapshot_date) AS last
    FROM {positions} JOIN codes ON code = symbol AND day = snapshot_date
    GROUP BY ALL
),
held AS (
    SELECT DISTINCT security, effective_on, true AS is_held FROM splits JOIN stays USING (security)
    WHERE first < effective_on AND effective_on <= last
)
SELECT security AS symbol, effective_on AS event_date, ratio AS announced_ratio,
       count(snapshot_date) AS candidate_count, min(snapshot_date) AS first_seen,
       CASE WHEN bool_or(round(median_ratio / ratio, 6) BETWEEN 0.9 AND 1.1) THEN 'confirmed'
            WHEN count(snapshot_date) > 0 THEN 'other_ratio'
            WHEN bool_or(is_held) THEN 'unseen'
            ELSE 'not_held' END AS status
FROM splits LEFT JOIN matches USING (security, effective_on) LEFT JOIN held USING (security, effective_on)
GROUP BY security, effective_on, ratio
UNION ALL
SELECT security, snapshot_date, NULL, count(*), snapshot_date, 'unannounced'
FROM matches WHERE effective_on IS NULL GROUP BY security, snapshot_date
