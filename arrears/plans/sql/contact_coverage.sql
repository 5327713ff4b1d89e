-- Contracts in stock per schema and portfolio and how many can be reached (run date 2024-06-28, 30-day window).
WITH p AS (
  SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, ddd, numero, status, data_ult_cpc FROM telefone
), b AS (
  SELECT DISTINCT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, ddd, numero FROM telefone_bloqueado
), fa AS (
  SELECT k, bool_or(ddd || numero IS NOT NULL) AS t,
    bool_or(coalesce(CAST(data_ult_cpc AS DATE) BETWEEN DATE '2024-05-30' AND DATE '2024-06-28', false)) AS c,
    bool_or(coalesce(status = 0 AND strlen(ddd || numero) = 11
                     AND coalesce(TRY_CAST(left(numero, 1) AS INTEGER) BETWEEN 6 AND 9, false)
                     AND NOT EXISTS (SELECT 1 FROM b WHERE b.k = p.k AND b.ddd = p.ddd AND b.numero = p.numero), false)) AS m
  FROM p WHERE k IS NOT NULL GROUP BY k
), ca AS (
  SELECT id_carteira, NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k,
    coalesce(regexp_replace(email, '^\s+|\s+$', '', 'g') <> '', false) AS e
  FROM contrato WHERE status <> 8
), fb AS (
  SELECT cd_contrato,
    bool_or(canal = 'FONE' AND ddd || numero IS NOT NULL) AS t,
    bool_or(canal = 'FONE' AND coalesce(CAST(dt_ult_cpc AS DATE) BETWEEN DATE '2024-05-30' AND DATE '2024-06-28', false)) AS c,
    bool_or(canal = 'EMAIL' AND coalesce(regexp_replace(endereco, '^\s+|\s+$', '', 'g') <> '', false)) AS e,
    bool_or(coalesce(canal = 'FONE' AND ativo = 1 AND bom = 1 AND confirmado = 1 AND cd_tipo_fone = 3
                     AND ddd IS NOT NULL AND numero IS NOT NULL, false)) AS m
  FROM cadcontato GROUP BY cd_contrato
), cb AS (
  SELECT cd_contrato, cd_banco FROM cadcontrato WHERE ativo = 1 AND cd_banco IN (73, 74, 75)
)
SELECT 'A' AS esquema, ca.id_carteira AS carteira, count(*) AS contratos,
  count(*) FILTER (WHERE coalesce(fa.t, false)) AS com_telefone,
  count(*) FILTER (WHERE coalesce(fa.m, false)) AS com_movel_confirmado,
  count(*) FILTER (WHERE coalesce(fa.c, false)) AS com_cpc_30d,
  count(*) FILTER (WHERE ca.e) AS com_email,
  count(*) FILTER (WHERE NOT coalesce(fa.t, false) AND NOT ca.e) AS sem_contato
FROM ca LEFT JOIN fa ON fa.k = ca.k GROUP BY ca.id_carteira
UNION ALL
SELECT 'B', cb.cd_banco, count(*),
  count(*) FILTER (WHERE coalesce(fb.t, false)),
  count(*) FILTER (WHERE coalesce(fb.m, false)),
  count(*) FILTER (WHERE coalesce(fb.c, false)),
  count(*) FILTER (WHERE coalesce(fb.e, false)),
  count(*) FILTER (WHERE NOT coalesce(fb.t, false) AND NOT coalesce(fb.e, false))
FROM cb LEFT JOIN fb ON fb.cd_contrato = cb.cd_contrato GROUP BY cb.cd_banco
