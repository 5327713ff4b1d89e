-- Debt recovered by each month since placement, per portfolio and placement month, as of 2024-06-28.
WITH c AS (
  SELECT id_contr, id_carteira, principal, CAST(data_importacao AS DATE) AS colocado, CAST(date_trunc('month', data_importacao) AS DATE) AS safra
  FROM contrato WHERE CAST(data_importacao AS DATE) <= DATE '2024-06-28'
), g AS (
  SELECT id_carteira, safra, count(*) AS contratos, CAST(coalesce(sum(principal), 0) AS DECIMAL(28, 2)) AS principal FROM c GROUP BY ALL
), m AS (
  SELECT *, CAST(unnest(range(date_diff('month', safra, DATE '2024-06-01') + 1)) AS INTEGER) AS mes FROM g
), p AS (
  SELECT id_carteira, safra, date_diff('month', safra, pago) AS mes, CAST(valor AS DECIMAL(32, 6)) AS valor
  FROM (SELECT id_contr, unnest(datas_pagamento) AS pago, round(CAST(total AS DECIMAL(30, 10)) / nullif(num_parcelas, 0), 6) AS valor FROM acordo) x
  JOIN c USING (id_contr) WHERE pago BETWEEN colocado AND DATE '2024-06-28'
)
SELECT m.id_carteira, m.safra, m.mes, contratos, principal, CAST(coalesce(sum(valor), 0) AS DECIMAL(32, 6)) AS recuperado,
  CAST(coalesce(sum(valor), 0) AS DOUBLE) / nullif(CAST(principal AS DOUBLE), 0) AS taxa
FROM m LEFT JOIN p ON p.id_carteira = m.id_carteira AND p.safra = m.safra AND p.mes <= m.mes
GROUP BY m.id_carteira, m.safra, m.mes, contratos, principal
