-- Contact-priority ranking of each schema-B contract's phones.
WITH 
  d AS (
    SELECT *, ddd || numero AS telefone,
           row_number() OVER (PARTITION BY cd_contrato, ddd || numero
             ORDER BY (dt_ult_cpc IS NULL), CASE WHEN confirmado = 1 THEN 0 ELSE 1 END, pontuacao DESC NULLS LAST,
                      dt_ult_cpc DESC NULLS LAST, cd_tipo_fone NULLS LAST, ddd, numero) AS dn
    FROM cadcontato WHERE canal = 'FONE' AND ddd IS NOT NULL AND numero IS NOT NULL
  ), rk AS (
    SELECT *, row_number() OVER (PARTITION BY cd_contrato
             ORDER BY (dt_ult_cpc IS NULL), CASE WHEN confirmado = 1 THEN 0 ELSE 1 END, pontuacao DESC NULLS LAST,
                      telefone) AS rnk
    FROM d WHERE dn = 1
  )
SELECT cd_contrato, telefone, CAST(rnk AS INTEGER) AS rank, CASE cd_tipo_fone WHEN 3 THEN 'CELULAR' WHEN 1 THEN 'FIXO' WHEN 2 THEN 'COMERCIAL' END AS tipo_telefone,
       confirmado, pontuacao, dt_ult_cpc
FROM rk
