SELECT snapshot_date, count(*) AS row_count, count(DISTINCT index_code) AS index_count,
       count(DISTINCT symbol) AS symbol_count, max(obs_count) AS max_obs_count
FROM {refine_history}
GROUP BY snapshot_date
