-- Portfolio-140 accounts reached today with a qualifying event.
SELECT c.id_contr, 'A|A|Jun 28 2024 04:00AM|Jun 28 2024 11:59PM|' || CAST(c.id_contr AS VARCHAR) || '|ALL' AS linha
FROM contrato c
WHERE c.id_carteira = 140 AND c.status <> 8
  AND c.id_contr IN (SELECT id_contr FROM historico WHERE CAST(data AS DATE) = DATE '2024-06-28' AND classe IN (9, 18, 546, 2644))
  AND NULLIF(regexp_replace(c.cpf, '[^0-9]', '', 'g'), '') IN (SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') FROM telefone WHERE CAST(data_ult_cpc AS DATE) = DATE '2024-06-28')
