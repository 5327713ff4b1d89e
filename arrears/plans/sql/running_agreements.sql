-- Portfolio-111 contracts whose latest agreement is valid, multi-instalment and due by day +15 (run date 2024-06-28).
WITH c AS (
  SELECT * FROM contrato WHERE id_carteira = 111 AND status <> 8
), latest AS (
  SELECT a.* FROM acordo a
  JOIN (SELECT id_contr, max(dt_acordo) AS m FROM acordo WHERE dt_acordo IS NOT NULL GROUP BY id_contr) x
    ON x.id_contr = a.id_contr AND a.dt_acordo = x.m
), a AS (
  SELECT *, CAST(total * 100 AS HUGEINT) AS cents FROM latest
  WHERE status = 0 AND num_parcelas >= 2 AND num_parc_aberto > 1
    AND CAST(venc_parc_aberto AS DATE) <= DATE '2024-07-13'
)
SELECT a.id_acordo, a.id_contr, c.num_contrato, c.cpf, c.nome, c.status AS status_contrato, a.dt_acordo, a.total,
  a.num_parcelas, a.num_parc_aberto, a.venc_parc_aberto,
  CAST(CAST(sign(a.cents) * ((2 * abs(a.cents) * 10000 + a.num_parcelas) // (2 * a.num_parcelas)) AS DECIMAL(28, 0))
       * CAST('0.000001' AS DECIMAL(7, 6)) AS DECIMAL(22, 6)) AS valor_parcela,
  CAST(DATE '2024-06-28' - c.prim_venc_original AS INTEGER) AS dias_atraso,
  CASE WHEN DATE '2024-06-28' - c.prim_venc_original BETWEEN 91 AND 540 THEN 'ATIVO'
       WHEN DATE '2024-06-28' - c.prim_venc_original >= 541 THEN 'WO' ELSE 'INDEFINIDO' END AS fase,
  CAST(a.venc_parc_aberto AS DATE) + 12 AS prazo_pagamento,
  list_max(a.datas_pagamento) AS ultimo_pagamento,
  t.ddd || t.numero AS telefone,
  (c.status = 5 AND a.num_parcelas <= 5) AS bsc,
  (a.id_funcionario = 9999) AS indireto,
  a.id_funcionario
FROM a JOIN c ON c.id_contr = a.id_contr
LEFT JOIN telefone t ON t.id_tel = c.id_tel
