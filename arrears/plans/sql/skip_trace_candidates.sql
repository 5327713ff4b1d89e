-- Persons with schema-A contracts in stock and no usable schema-A phone, with the schema-B phones under their tax id.
WITH a AS (
  SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, count(*) AS contratos_a
  FROM contrato WHERE status <> 8 AND NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') IS NOT NULL GROUP BY 1
), b AS (
  SELECT DISTINCT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, ddd, numero FROM telefone_bloqueado
), u AS (
  SELECT DISTINCT NULLIF(regexp_replace(t.cpf, '[^0-9]', '', 'g'), '') AS k FROM telefone t
  WHERE t.ddd IS NOT NULL AND t.numero IS NOT NULL AND coalesce(t.status <> 2, true)
    AND NOT EXISTS (SELECT 1 FROM b WHERE b.k = NULLIF(regexp_replace(t.cpf, '[^0-9]', '', 'g'), '')
                    AND b.ddd = t.ddd AND b.numero = t.numero)
), gone AS (
  SELECT * FROM a WHERE k NOT IN (SELECT k FROM u WHERE k IS NOT NULL)
), f AS (
  SELECT NULLIF(regexp_replace(c.cpf, '[^0-9]', '', 'g'), '') AS k, p.ddd || p.numero AS telefone,
    count(DISTINCT p.cd_contrato) AS contratos_b, max(p.dt_ult_cpc) AS ultimo_cpc
  FROM cadcontato p JOIN cadcontrato c ON c.cd_contrato = p.cd_contrato
  WHERE p.canal = 'FONE' AND p.ativo = 1 AND p.bom = 1 AND p.ddd IS NOT NULL AND p.numero IS NOT NULL
  GROUP BY 1, 2
)
SELECT gone.k AS cpf, f.telefone, gone.contratos_a, f.contratos_b, f.ultimo_cpc
FROM gone JOIN f ON f.k = gone.k
