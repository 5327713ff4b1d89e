-- Portfolio, contract status and agreement status labels of every agreement.
SELECT a.id_acordo, a.id_contr, CASE c.id_carteira WHEN 110 THEN 'AMIGAVEL' WHEN 111 THEN 'CONTENCIOSO' WHEN 112 THEN 'CARRINHO ABANDONADO' WHEN 113 THEN 'PJ AMIGAVEL' WHEN 114 THEN 'PJ CONTENCIOSO' WHEN 115 THEN 'ULTRA' WHEN 140 THEN 'MAGALU - TELECOBRANCA' END AS carteira, CASE c.status WHEN 0 THEN 'EM COBRANCA' WHEN 4 THEN 'EM ACORDO' WHEN 5 THEN 'ACORDO EM ATRASO' WHEN 8 THEN 'DEVOLVIDO' END AS status_contrato,
       CASE a.status WHEN 0 THEN 'Valido' WHEN 1 THEN 'Pre-Acordo' WHEN 2 THEN 'Refeito' WHEN 3 THEN 'Proposta de Acordo' WHEN 4 THEN 'Cancelado' WHEN 5 THEN 'Invalido' WHEN 6 THEN 'Pre-acordo Invalido' WHEN 7 THEN 'Liquidado' WHEN 8 THEN 'Refeito Liquidado' ELSE 'INDEFINIDO' END AS status_acordo
FROM acordo a LEFT JOIN contrato c ON c.id_contr = a.id_contr
