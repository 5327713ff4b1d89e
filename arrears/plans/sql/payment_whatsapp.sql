-- Every slip link of the agreements due on 2024-06-28 paired with each good confirmed mobile, default text.
WITH s AS (
  SELECT a.cd_contrato, c.cd_banco, a.boleto_link
  FROM cadacordo a JOIN cadcontrato c ON c.cd_contrato = a.cd_contrato
  WHERE a.status = 0 AND CAST(a.dt_vencimento AS DATE) = DATE '2024-06-28' AND a.boleto_link IS NOT NULL
    AND c.ativo = 1 AND c.cd_banco IN (73, 74, 75)
)
SELECT DISTINCT s.cd_contrato,
  CASE s.cd_banco WHEN 73 THEN 'E&F AMIGAVEL' WHEN 74 THEN 'E&F CONTENCIOSO SG' WHEN 75 THEN 'E&F CONTENCIOSO CG' END AS segmento,
  p.ddd, p.numero, 'Seu boleto do acordo vence hoje. Acesse: ' || s.boleto_link AS mensagem
FROM s JOIN cadcontato p ON p.cd_contrato = s.cd_contrato
WHERE p.canal = 'FONE' AND p.ativo = 1 AND p.bom = 1 AND p.confirmado = 1 AND p.cd_tipo_fone = 3
  AND p.ddd IS NOT NULL AND p.numero IS NOT NULL
