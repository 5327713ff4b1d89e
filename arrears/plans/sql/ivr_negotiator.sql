-- Portfolio 110 at 1-30 days past due (run date 2024-06-28): fifteen unblocked phone slots, e-mail, date and balance; empty constants.
WITH c AS (
  SELECT id_contr, num_contrato, cpf, nome, saldo_att, CAST(DATE '2024-06-28' - prim_venc_original AS INTEGER) AS d,
         NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k
  FROM contrato WHERE id_carteira = 110 AND status = 0 AND DATE '2024-06-28' - prim_venc_original BETWEEN 1 AND 30
), b AS (
  SELECT DISTINCT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, ddd, numero FROM telefone_bloqueado
), p AS (
  SELECT NULLIF(regexp_replace(t.cpf, '[^0-9]', '', 'g'), '') AS k, t.ddd, t.numero, t.ddd || t.numero AS f, t.data_ult_cpc
  FROM telefone t WHERE length(t.ddd || t.numero) >= 11
), v AS (
  SELECT k, f, max(data_ult_cpc) AS m FROM p
  WHERE k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM b WHERE b.k = p.k AND b.ddd = p.ddd AND b.numero = p.numero)
  GROUP BY k, f
), r1 AS (
  SELECT k, regexp_replace(f, '[^0-9]', '', 'g') AS tel, row_number() OVER (PARTITION BY k ORDER BY m DESC NULLS LAST, f) AS pos FROM v
), r2 AS (
  SELECT k, tel, row_number() OVER (PARTITION BY k ORDER BY min(pos)) AS rn FROM r1 WHERE length(tel) >= 11 GROUP BY k, tel
), s AS (
  SELECT k,
    coalesce(max(CASE WHEN rn = 1 THEN tel END), '') AS telefone_01,
    coalesce(max(CASE WHEN rn = 2 THEN tel END), '') AS telefone_02,
    coalesce(max(CASE WHEN rn = 3 THEN tel END), '') AS telefone_03,
    coalesce(max(CASE WHEN rn = 4 THEN tel END), '') AS telefone_04,
    coalesce(max(CASE WHEN rn = 5 THEN tel END), '') AS telefone_05,
    coalesce(max(CASE WHEN rn = 6 THEN tel END), '') AS telefone_06,
    coalesce(max(CASE WHEN rn = 7 THEN tel END), '') AS telefone_07,
    coalesce(max(CASE WHEN rn = 8 THEN tel END), '') AS telefone_08,
    coalesce(max(CASE WHEN rn = 9 THEN tel END), '') AS telefone_09,
    coalesce(max(CASE WHEN rn = 10 THEN tel END), '') AS telefone_10,
    coalesce(max(CASE WHEN rn = 11 THEN tel END), '') AS telefone_11,
    coalesce(max(CASE WHEN rn = 12 THEN tel END), '') AS telefone_12,
    coalesce(max(CASE WHEN rn = 13 THEN tel END), '') AS telefone_13,
    coalesce(max(CASE WHEN rn = 14 THEN tel END), '') AS telefone_14,
    coalesce(max(CASE WHEN rn = 15 THEN tel END), '') AS telefone_15
  FROM r2 WHERE rn <= 15 GROUP BY k
), e AS (
  SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, max(email) AS email FROM contrato GROUP BY 1
)
SELECT c.id_contr, c.num_contrato, c.cpf, c.nome, c.d AS dias_atraso, s.telefone_01, s.telefone_02, s.telefone_03, s.telefone_04, s.telefone_05, s.telefone_06, s.telefone_07, s.telefone_08, s.telefone_09, s.telefone_10, s.telefone_11, s.telefone_12, s.telefone_13, s.telefone_14, s.telefone_15,
  '' AS coringa_1, '' AS coringa_2, coalesce(e.email, '') AS coringa_3, '28/06/2024' AS coringa_4, '' AS coringa_5,
  coalesce(replace(CAST(round(TRY_CAST(replace(c.saldo_att, ',', '.') AS DECIMAL(38, 10)), 2) AS VARCHAR), '.', ','), '') AS coringa_6,
  '' AS coringa_7, '' AS coringa_8, '' AS coringa_9, '' AS coringa_10
FROM c JOIN s ON s.k = c.k
LEFT JOIN e ON e.k = c.k
