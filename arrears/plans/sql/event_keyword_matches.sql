-- Schema-B events from 2024-06-01 to 2024-06-28 whose name holds a keyword.
SELECT DISTINCT cd_contrato, cd_evento, evento_nome, data_hora,
       CASE WHEN strip_accents(upper(evento_nome)) LIKE '%ACORDO%' THEN 'ACORDO' ELSE 'ALEGA PAGTO' END AS palavra
FROM cadacionamento
WHERE CAST(data_hora AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-28' AND evento_nome IS NOT NULL AND (strip_accents(upper(evento_nome)) LIKE '%ACORDO%' OR strip_accents(upper(evento_nome)) LIKE '%ALEGA PAGTO%')
