-- Agreements made on the run date in portfolio 111, with days past due.
SELECT a.id_acordo, c.id_contr, c.num_contrato, c.cpf, c.nome, 'CONTENCIOSO' AS carteira,
       CASE c.status WHEN 4 THEN 'EM ACORDO' WHEN 5 THEN 'ACORDO EM ATRASO' END AS status_contrato,
       CASE a.status WHEN 0 THEN 'Valido' WHEN 3 THEN 'Proposta de Acordo' WHEN 4 THEN 'Cancelado'
         WHEN 7 THEN 'Liquidado' END AS status_acordo,
       a.dt_acordo, a.total, a.num_parcelas, a.id_funcionario,
       CAST(DATE '2024-06-28' - c.prim_venc_original AS INTEGER) AS dias_atraso
FROM acordo a JOIN contrato c ON a.id_contr = c.id_contr
WHERE c.id_carteira = 111 AND c.status IN (4, 5)
  AND a.status IN (0, 3, 4, 7) AND CAST(a.dt_acordo AS DATE) = DATE '2024-06-28'
