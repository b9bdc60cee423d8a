-- The typed rows that name a holding.
SELECT * FROM {typed_rows} WHERE symbol <> 'Quantidade Teórica Total'
