-- Agreements per portfolio, agreement month and outcome, with contracts and total value.
SELECT id_carteira,
  CASE id_carteira WHEN 110 THEN 'AMIGAVEL' WHEN 111 THEN 'CONTENCIOSO' WHEN 112 THEN 'CARRINHO ABANDONADO'
    WHEN 113 THEN 'PJ AMIGAVEL' WHEN 114 THEN 'PJ CONTENCIOSO' WHEN 115 THEN 'ULTRA' WHEN 140 THEN 'MAGALU - TELECOBRANCA' END AS carteira,
  CAST(date_trunc('month', CAST(dt_acordo AS DATE)) AS DATE) AS mes,
  CASE WHEN status IN (7, 8) THEN 'QUITADO' WHEN status IN (4, 5, 6) THEN 'QUEBRADO'
       WHEN status = 0 THEN 'EM ANDAMENTO' WHEN status IN (1, 3) THEN 'PROPOSTO' WHEN status = 2 THEN 'REFEITO' ELSE 'INDEFINIDO' END AS desfecho,
  count(*) AS acordos, count(DISTINCT id_contr) AS contratos, CAST(sum(total) AS DECIMAL(38, 2)) AS valor_total
FROM acordo GROUP BY ALL
