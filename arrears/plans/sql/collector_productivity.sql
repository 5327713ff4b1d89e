-- Agreements per employee and agreement day, with value and outcomes so far.
SELECT id_funcionario, id_funcionario = 9999 AS indireto, CAST(dt_acordo AS DATE) AS dia, count(*) AS acordos,
  CAST(sum(total) AS DECIMAL(38, 2)) AS valor_total,
  count(*) FILTER (WHERE status IN (7, 8)) AS quitados,
  count(*) FILTER (WHERE status IN (4, 5, 6)) AS quebrados,
  count(*) FILTER (WHERE status = 0) AS em_andamento
FROM acordo WHERE dt_acordo IS NOT NULL
GROUP BY id_funcionario, CAST(dt_acordo AS DATE)
