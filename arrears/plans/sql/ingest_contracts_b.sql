-- Clean schema-B contracts: tax ids padded to 11 digits, flags and text normalised.
WITH s AS (SELECT *, regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS d FROM cadcontrato)
SELECT cd_contrato, contrato_unico, contrato, lpad(d, 11, '0') AS cpf, regexp_replace(regexp_replace(nome, '\s+', ' ', 'g'), '^ | $', '', 'g') AS nome, cd_banco, ativo,
  ativo = 1 AS em_estoque,
  CASE WHEN upper(regexp_replace(suspenso, '^\s+|\s+$', '', 'g')) IN ('S', 'N') THEN upper(regexp_replace(suspenso, '^\s+|\s+$', '', 'g')) END AS suspenso,
  upper(regexp_replace(uf_operacao, '^\s+|\s+$', '', 'g')) AS uf_operacao, vl_contrato, dt_ult_acionamento, dt_hora_retomada, dias_atraso,
  NULLIF(upper(regexp_replace(desc_modalidade, '^\s+|\s+$', '', 'g')), '') AS desc_modalidade
FROM s WHERE length(d) BETWEEN 1 AND 11
