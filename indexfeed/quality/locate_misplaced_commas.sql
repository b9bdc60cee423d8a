SELECT f.index_code, f.snapshot_date, f.file_name, symbol AS code, weight_pct, weight_pct / 10 AS repaired_pct,
       count(*) OVER (PARTITION BY f.index_code, f.snapshot_date, f.file_name) AS suspect_count
FROM {reconcile_total_rows} f
JOIN {typed_rows} r ON r.index_code = f.index_code AND r.date_text = f.snapshot_date AND r.file_name = f.file_name
WHERE status = 'weight_mismatch' AND weight_sum > stated_weight AND symbol <> 'Quantidade Teórica Total'
  AND round(abs(weight_sum - weight_pct + weight_pct / 10 - stated_weight), 6)
      <= round(0.0005::DOUBLE * holding_count, 6)
