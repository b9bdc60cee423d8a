WITH files AS (
    SELECT index_code, snapshot_date, file_name,
           greatest(make_timestamp(epoch_us(min(loaded_at)))::DATE - snapshot_date, 0)::INT AS delay
    FROM {typed_rows}
    WHERE snapshot_date IS NOT NULL
    GROUP BY index_code, snapshot_date, file_name
)
SELECT index_code, date_trunc('month', snapshot_date)::DATE AS month_start, count(*) AS file_count,
       count(*) FILTER (delay > 0) AS late_count, max(delay) AS max_delay_days, avg(delay) AS mean_delay_days,
       first(file_name ORDER BY delay DESC, file_name) FILTER (delay > 0) AS worst_file
FROM files
GROUP BY ALL
