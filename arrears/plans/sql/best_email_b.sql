-- Preferred e-mail address of each schema-B contract.
SELECT cd_contrato, email, confirmado FROM (
  SELECT cd_contrato, email, confirmado, row_number() OVER (PARTITION BY cd_contrato ORDER BY confirmado DESC, email) AS rn
  FROM (SELECT cd_contrato, regexp_replace(endereco, '^\s+|\s+$', '', 'g') AS email, coalesce(bom = 1 AND confirmado = 1, false) AS confirmado
        FROM cadcontato WHERE canal = 'EMAIL' AND endereco IS NOT NULL) e
  WHERE email <> '') x WHERE rn = 1
