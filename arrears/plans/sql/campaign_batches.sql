-- Portfolio-140 contracts in id order, batches of 30.
SELECT id_contr, row_number() OVER (ORDER BY id_contr) AS posicao,
       CAST((row_number() OVER (ORDER BY id_contr) - 1) // 30 + 1 AS INTEGER) AS lote
FROM contrato WHERE id_carteira = 140
