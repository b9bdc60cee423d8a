SELECT * FROM {refine_history}
WHERE symbol IN (SELECT code FROM listings WHERE sector = 'Bancos')
  AND snapshot_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
