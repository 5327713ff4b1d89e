-- Portfolio-140 exclusion lines for every event day: a qualifying event that day and a phone of the person reached that day.
WITH ev AS (
  SELECT DISTINCT id_contr, CAST(data AS DATE) AS dia FROM historico WHERE classe IN (9, 18, 546, 2644)
), ph AS (
  SELECT DISTINCT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, CAST(data_ult_cpc AS DATE) AS dia
  FROM telefone WHERE data_ult_cpc IS NOT NULL
)
SELECT ev.dia, c.id_contr,
  'A|A|' || strftime(ev.dia, '%b %d %Y') || ' 04:00AM|' || strftime(ev.dia, '%b %d %Y') || ' 11:59PM|'
    || CAST(c.id_contr AS VARCHAR) || '|ALL' AS linha
FROM ev JOIN contrato c ON c.id_contr = ev.id_contr
JOIN ph ON ph.k = NULLIF(regexp_replace(c.cpf, '[^0-9]', '', 'g'), '') AND ph.dia = ev.dia
WHERE c.id_carteira = 140 AND c.status <> 8
