-- Active schema-B agreements due within two days, with the contract's latest phone.
WITH c AS (
  SELECT cd_contrato, contrato, cpf, nome, cd_banco, dias_atraso
  FROM cadcontrato WHERE ativo = 1 AND cd_banco IN (73, 74, 75)
), a AS (
  SELECT cd_contrato, cd_acordo, id_acordo_api, qtd_parcelas, dt_vencimento, status
  FROM cadacordo
  WHERE status IN (0, 2) AND CAST(dt_vencimento AS DATE) BETWEEN DATE '2024-06-28' AND DATE '2024-06-30'
), p AS (
  SELECT cd_contrato, telefone FROM (
    SELECT cd_contrato, ddd || numero AS telefone,
           row_number() OVER (PARTITION BY cd_contrato ORDER BY dt_ult_cpc DESC NULLS LAST, ddd || numero) AS rn
    FROM cadcontato
    WHERE canal = 'FONE' AND ddd IS NOT NULL AND numero IS NOT NULL AND length(numero) >= 8) t
  WHERE rn = 1
)
SELECT c.cd_contrato, c.contrato, c.cpf, c.nome,
       CASE c.cd_banco WHEN 73 THEN 'E&F AMIGAVEL' WHEN 74 THEN 'E&F CONTENCIOSO SG'
         WHEN 75 THEN 'E&F CONTENCIOSO CG' END AS segmento,
       a.cd_acordo, a.id_acordo_api, a.qtd_parcelas, a.dt_vencimento, a.status AS status_acordo,
       c.dias_atraso, p.telefone
FROM a JOIN c ON a.cd_contrato = c.cd_contrato
LEFT JOIN p ON p.cd_contrato = c.cd_contrato
