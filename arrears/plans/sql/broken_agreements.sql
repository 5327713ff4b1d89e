-- Portfolio-140 agreements whose open instalment fell due yesterday.
WITH c AS (
  SELECT id_contr, num_contrato, cpf, nome, status, principal,
         NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k
  FROM contrato WHERE id_carteira = 140 AND status IS NOT NULL AND status <> 8
), a AS (
  SELECT id_acordo, id_contr, status, venc_parc_aberto
  FROM acordo
  WHERE status BETWEEN 0 AND 8 AND CAST(venc_parc_aberto AS DATE) = DATE '2024-06-27'
), p AS (
  SELECT k, ddd || numero AS telefone FROM (
    SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, ddd, numero,
           row_number() OVER (PARTITION BY NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '')
                              ORDER BY data_ult_cpc DESC NULLS LAST, id_tel) AS rn
    FROM telefone) t
  WHERE rn = 1 AND k IS NOT NULL
)
SELECT c.id_contr, c.num_contrato, c.cpf, c.nome, 'MAGALU - TELECOBRANCA' AS carteira,
       CASE c.status WHEN 0 THEN 'EM COBRANCA' WHEN 4 THEN 'EM ACORDO' WHEN 5 THEN 'ACORDO EM ATRASO' END AS status_contrato,
       a.id_acordo,
       CASE a.status WHEN 0 THEN 'Valido' WHEN 1 THEN 'Pre-Acordo' WHEN 2 THEN 'Refeito'
         WHEN 3 THEN 'Proposta de Acordo' WHEN 4 THEN 'Cancelado' WHEN 5 THEN 'Invalido'
         WHEN 6 THEN 'Pre-acordo Invalido' WHEN 7 THEN 'Liquidado' WHEN 8 THEN 'Refeito Liquidado' END AS status_acordo,
       a.venc_parc_aberto, c.principal, p.telefone
FROM a JOIN c ON a.id_contr = c.id_contr
LEFT JOIN p ON p.k = c.k
