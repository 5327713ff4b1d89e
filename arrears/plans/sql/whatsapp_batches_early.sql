-- Portfolio 140 at 6-30 days with the best mobile, batches of 100 in id order.
WITH c AS (
  SELECT id_contr, num_contrato, cpf, nome, CAST(DATE '2024-06-28' - prim_venc_original AS INTEGER) AS d, NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k
  FROM contrato WHERE id_carteira = 140 AND status = 0 AND DATE '2024-06-28' - prim_venc_original BETWEEN 6 AND 30
), best AS (SELECT k, id_tel, ddd || numero AS telefone, data_ult_cpc FROM (SELECT p.*, row_number() OVER (PARTITION BY p.k ORDER BY p.data_ult_cpc DESC, p.id_tel) AS rn FROM (SELECT t.*, NULLIF(regexp_replace(t.cpf, '[^0-9]', '', 'g'), '') AS k FROM telefone t WHERE t.status = 0 AND t.data_ult_cpc IS NOT NULL AND length(t.ddd || t.numero) = 11 AND TRY_CAST(left(t.numero, 1) AS INTEGER) BETWEEN 6 AND 9) p WHERE p.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, ddd, numero FROM telefone_bloqueado) b WHERE b.k = p.k AND b.ddd = p.ddd AND b.numero = p.numero)) x WHERE rn = 1),
l AS (
  SELECT c.id_contr, c.num_contrato, c.cpf, c.nome, 'EM COBRANCA' AS status_contrato, c.d AS dias_atraso,
         CASE WHEN c.d BETWEEN 6 AND 30 THEN '1. 6 a 30 Dias' WHEN c.d >= 31 THEN 'OVER 30' ELSE 'VERIFICAR' END AS faixa, best.telefone
  FROM c JOIN best ON best.k = c.k
)
SELECT *, CAST((row_number() OVER (ORDER BY id_contr) - 1) // 100 + 1 AS INTEGER) AS lote FROM l
