-- Portfolios 110 and 115 at 7-90 days past due (run date 2024-06-28), ten unblocked phone slots, one row per contract number.
WITH c AS (
  SELECT num_contrato, id_contr, cpf, nome, id_carteira, CAST(DATE '2024-06-28' - prim_venc_original AS INTEGER) AS d,
         NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k
  FROM contrato WHERE id_carteira IN (110, 115) AND status = 0 AND DATE '2024-06-28' - prim_venc_original BETWEEN 7 AND 90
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
    coalesce(max(CASE WHEN rn = 10 THEN tel END), '') AS telefone_10
  FROM r2 WHERE rn <= 10 GROUP BY k
), w AS (
  SELECT c.*, s.telefone_01, s.telefone_02, s.telefone_03, s.telefone_04, s.telefone_05, s.telefone_06, s.telefone_07, s.telefone_08, s.telefone_09, s.telefone_10,
         row_number() OVER (PARTITION BY c.num_contrato ORDER BY CASE c.id_carteira WHEN 110 THEN 0 ELSE 1 END, c.id_contr) AS q
  FROM c JOIN s ON s.k = c.k
)
SELECT num_contrato, id_contr, cpf, nome, CASE id_carteira WHEN 110 THEN 'AMIGAVEL' ELSE 'ULTRA' END AS carteira,
  d AS dias_atraso, telefone_01, telefone_02, telefone_03, telefone_04, telefone_05, telefone_06, telefone_07, telefone_08, telefone_09, telefone_10
FROM w WHERE q = 1
