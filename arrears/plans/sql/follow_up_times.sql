-- Follow-up time of each taken-back contract with a zero shift.
SELECT cd_contrato, dt_hora_retomada AS retomada, dt_hora_retomada AS retorno,
       strftime(dt_hora_retomada, '%d/%m/%Y %H:%M:%S') AS retorno_texto
FROM cadcontrato WHERE dt_hora_retomada IS NOT NULL
