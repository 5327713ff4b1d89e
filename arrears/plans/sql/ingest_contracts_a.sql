-- Clean schema-A contracts: rows whose tax id has exactly 11 digits, normalised fields.
WITH s AS (
  SELECT id_contr, upper(regexp_replace(num_contrato, '^\s+|\s+$', '', 'g')) AS num_contrato, regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS cpf, regexp_replace(regexp_replace(nome, '\s+', ' ', 'g'), '^ | $', '', 'g') AS nome,
    id_carteira, status, principal, prim_venc_original, data_importacao, upper(regexp_replace(uf, '^\s+|\s+$', '', 'g')) AS u,
    TRY_CAST(TRY_CAST(replace(saldo_att, ',', '.') AS DECIMAL(38, 10)) AS DECIMAL(18, 2)) AS saldo,
    NULLIF(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email, id_tel
  FROM contrato
)
SELECT id_contr, num_contrato, cpf, nome, id_carteira, status, principal, prim_venc_original, data_importacao,
  CASE WHEN u IN ('AC', 'AL', 'AP', 'AM', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MT', 'MS', 'MG', 'PA', 'PB', 'PR', 'PE', 'PI', 'RJ', 'RN', 'RS', 'RO', 'RR', 'SC', 'SP', 'SE', 'TO') THEN u END AS uf, saldo, email, id_tel
FROM s WHERE length(cpf) = 11
