-- One row per distinct, valid schema-B phone row.
WITH p AS (
  SELECT cd_contrato, regexp_replace(coalesce(ddd, ''), '[^0-9]', '', 'g') AS ddd, regexp_replace(coalesce(numero, ''), '[^0-9]', '', 'g') AS numero, coalesce(cd_tipo_fone = 3, false) AS movel,
    ativo, bom, confirmado, dt_ult_cpc, pontuacao
  FROM (SELECT DISTINCT * FROM cadcontato) r WHERE canal = 'FONE'
)
SELECT cd_contrato, ddd, numero, ddd || numero AS fone, movel, ativo, bom, confirmado, dt_ult_cpc, pontuacao
FROM p WHERE length(ddd) = 2 AND length(numero) IN (8, 9)
