-- Every phone known for a person across both schemas.
WITH a AS (SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS cpf, ddd || numero AS telefone, true AS a, false AS b, data_ult_cpc AS cpc FROM telefone),
b AS (SELECT NULLIF(regexp_replace(k.cpf, '[^0-9]', '', 'g'), '') AS cpf, f.ddd || f.numero AS telefone, false AS a, true AS b, f.dt_ult_cpc AS cpc
      FROM cadcontato f JOIN cadcontrato k ON k.cd_contrato = f.cd_contrato WHERE f.canal = 'FONE'),
m AS (SELECT cpf, telefone, bool_or(a) AS em_a, bool_or(b) AS em_b, max(cpc) AS ultimo_cpc
      FROM (SELECT * FROM a UNION ALL SELECT * FROM b) u WHERE cpf IS NOT NULL AND telefone IS NOT NULL GROUP BY 1, 2),
ca AS (SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS cpf, count(*) AS n FROM contrato GROUP BY 1),
cb AS (SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS cpf, count(*) AS n FROM cadcontrato GROUP BY 1)
SELECT m.cpf, m.telefone, m.em_a, m.em_b, m.ultimo_cpc, coalesce(ca.n, 0) AS contratos_a, coalesce(cb.n, 0) AS contratos_b
FROM m LEFT JOIN ca ON ca.cpf = m.cpf LEFT JOIN cb ON cb.cpf = m.cpf
