-- Every slip of the agreements due on 2024-06-28 paired with each good confirmed mobile, default texts.
WITH s AS (
  SELECT a.cd_contrato, c.cd_banco, a.linha_digitavel
  FROM cadacordo a JOIN cadcontrato c ON c.cd_contrato = a.cd_contrato
  WHERE a.status = 0 AND CAST(a.dt_vencimento AS DATE) = DATE '2024-06-28'
    AND a.linha_digitavel IS NOT NULL AND a.boleto_link IS NOT NULL
    AND c.ativo = 1 AND c.cd_banco IN (73, 74, 75)
), p AS (
  SELECT cd_contrato, TRY_CAST(ddd AS BIGINT) AS ddd, TRY_CAST(numero AS BIGINT) AS numero
  FROM cadcontato WHERE canal = 'FONE' AND ativo = 1 AND bom = 1 AND confirmado = 1 AND cd_tipo_fone = 3
)
SELECT DISTINCT s.cd_contrato,
  CASE s.cd_banco WHEN 73 THEN 'E&F AMIGAVEL' WHEN 74 THEN 'E&F CONTENCIOSO SG' WHEN 75 THEN 'E&F CONTENCIOSO CG' END AS segmento,
  p.ddd, p.numero,
  CASE s.cd_banco
    WHEN 73 THEN 'E&F: sua parcela vence hoje. Pague com a linha digitavel ' || s.linha_digitavel
    WHEN 74 THEN 'E&F: evite encargos, pague hoje com a linha digitavel ' || s.linha_digitavel
    WHEN 75 THEN 'E&F: seu acordo vence hoje. Linha digitavel: ' || s.linha_digitavel
  END AS mensagem
FROM s JOIN p ON p.cd_contrato = s.cd_contrato
WHERE p.ddd IS NOT NULL AND p.numero IS NOT NULL
