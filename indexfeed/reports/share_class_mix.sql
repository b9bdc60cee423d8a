SELECT index_code, snapshot_date, count(*) AS holding_count,
       coalesce(sum(weight_pct) FILTER (share_type = 'ON'), 0) AS common_pct,
       coalesce(sum(weight_pct) FILTER (share_type LIKE 'PN%'), 0) AS preferred_pct,
       coalesce(sum(weight_pct) FILTER (share_type = 'UNT'), 0) AS unit_pct,
       coalesce(sum(weight_pct) FILTER (share_type NOT IN ('ON', 'UNT') AND share_type NOT LIKE 'PN%'), 0) AS other_pct
FROM (SELECT *, split_part(ltrim(coalesce(share_class, ''), ' '), ' ', 1) AS share_type FROM {positions})
GROUP BY index_code, snapshot_date
