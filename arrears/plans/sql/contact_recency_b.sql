-- Contact lag and status flags of every schema-B contract.
SELECT cd_contrato, CAST(DATE '2024-06-28' - CAST(dt_ult_acionamento AS DATE) AS INTEGER) AS dias_sem_acionamento,
       CASE WHEN ativo = 1 THEN 'SIM' ELSE 'NAO' END AS ativo_flag,
       CASE WHEN suspenso = 'S' THEN 'SIM' ELSE 'NAO' END AS suspenso_flag,
       CASE WHEN coalesce(cd_status_judicial <> 0, false) THEN 'SIM' ELSE 'NAO' END AS judicial,
       coalesce(CAST(dt_hora_retomada AS DATE) = DATE '2024-06-28', false) AS retomado_hoje,
       ativo = 1 OR coalesce(CAST(dt_hora_retomada AS DATE) = DATE '2024-06-28', false) AS em_estoque
FROM cadcontrato
