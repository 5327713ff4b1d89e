-- Distinct contact events of both schemas, filed under their event day.
SELECT 'A' AS origem, id_contr AS id_contrato, id_tel, codigo, classe, CAST(NULL AS VARCHAR) AS evento,
  data AS momento, dt_carga AS carga, CAST(data AS DATE) AS dia
FROM (SELECT DISTINCT * FROM historico) a
UNION ALL
SELECT 'B', cd_contrato, CAST(NULL AS BIGINT), cd_evento, CAST(NULL AS INTEGER), regexp_replace(evento_nome, '^\s+|\s+$', '', 'g'),
  data_hora, dt_carga, CAST(data_hora AS DATE)
FROM (SELECT DISTINCT * FROM cadacionamento) b
