-- Clean schema-A phones (11-digit tax id, 2-digit area code, 8 or 9-digit number) with block flags.
WITH p AS (
  SELECT id_tel, regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS cpf, regexp_replace(coalesce(ddd, ''), '[^0-9]', '', 'g') AS ddd, regexp_replace(coalesce(numero, ''), '[^0-9]', '', 'g') AS numero, status, origem, data_ult_cpc
  FROM telefone
), b AS (
  SELECT DISTINCT regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS cpf, regexp_replace(coalesce(ddd, ''), '[^0-9]', '', 'g') AS ddd, regexp_replace(coalesce(numero, ''), '[^0-9]', '', 'g') AS numero FROM telefone_bloqueado
)
SELECT id_tel, cpf, ddd, numero, ddd || numero AS fone,
  (length(numero) = 9 AND left(numero, 1) IN ('6', '7', '8', '9')) AS movel, status, origem, data_ult_cpc,
  EXISTS (SELECT 1 FROM b WHERE b.cpf = p.cpf AND b.ddd = p.ddd AND b.numero = p.numero) AS bloqueado,
  EXISTS (SELECT 1 FROM b WHERE b.ddd = p.ddd AND b.numero = p.numero AND b.cpf <> p.cpf) AS bloqueado_outro
FROM p WHERE length(cpf) = 11 AND length(ddd) = 2 AND length(numero) IN (8, 9)
