-- Distinct contact events, right-party contacts (classes 9, 11, 18) and contracts reached per portfolio, weekday and hour.
WITH e AS (SELECT DISTINCT * FROM historico)
SELECT CASE c.id_carteira WHEN 110 THEN 'AMIGAVEL' WHEN 111 THEN 'CONTENCIOSO' WHEN 112 THEN 'CARRINHO ABANDONADO'
    WHEN 113 THEN 'PJ AMIGAVEL' WHEN 114 THEN 'PJ CONTENCIOSO' WHEN 115 THEN 'ULTRA' WHEN 140 THEN 'MAGALU - TELECOBRANCA' END AS carteira,
  c.id_carteira,
  ['seg', 'ter', 'qua', 'qui', 'sex', 'sab', 'dom'][isodow(e.data)] AS dia_semana,
  CAST(hour(e.data) AS INTEGER) AS hora,
  count(*) AS eventos, count(*) FILTER (WHERE e.classe IN (9, 11, 18)) AS cpc, count(DISTINCT e.id_contr) FILTER (WHERE e.classe IN (9, 11, 18)) AS contratos
FROM e JOIN contrato c ON c.id_contr = e.id_contr
GROUP BY ALL
