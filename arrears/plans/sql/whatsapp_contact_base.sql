-- Active schema-B contracts paired with each active, good mobile, in contact-priority order (run date 2024-06-28).
WITH c AS (
  SELECT cd_contrato, contrato, cpf, nome, cd_banco FROM cadcontrato WHERE ativo = 1 AND cd_banco IN (73, 74, 75)
), o AS (
  SELECT cd_contrato, CAST(DATE '2024-06-28' - min(data_vencimento) AS INTEGER) AS d
  FROM cadprestacao WHERE data_pagamento = DATE '0001-01-01' AND data_vencimento IS NOT NULL GROUP BY cd_contrato
), ph AS (
  SELECT *, ddd || numero AS telefone,
         row_number() OVER (PARTITION BY cd_contrato, ddd || numero
           ORDER BY (dt_ult_cpc IS NULL), CASE WHEN confirmado = 1 THEN 0 ELSE 1 END, pontuacao DESC NULLS LAST,
                    dt_ult_cpc DESC NULLS LAST) AS dn
  FROM cadcontato
  WHERE canal = 'FONE' AND ativo = 1 AND bom = 1 AND cd_tipo_fone = 3 AND confirmado IN (0, 1)
    AND ddd IS NOT NULL AND numero IS NOT NULL
), rk AS (
  SELECT *, row_number() OVER (PARTITION BY cd_contrato
           ORDER BY (dt_ult_cpc IS NULL), CASE WHEN confirmado = 1 THEN 0 ELSE 1 END, pontuacao DESC NULLS LAST, telefone) AS prioridade
  FROM ph WHERE dn = 1
)
SELECT c.cd_contrato, c.contrato, c.cpf, c.nome,
  CASE c.cd_banco WHEN 73 THEN 'E&F AMIGAVEL' WHEN 74 THEN 'E&F CONTENCIOSO SG' WHEN 75 THEN 'E&F CONTENCIOSO CG' END AS segmento,
  o.d AS dias_atraso,
  CASE WHEN o.d IS NULL THEN NULL
    WHEN c.cd_banco = 73 THEN CASE WHEN o.d BETWEEN 7 AND 15 THEN '1. 7 A 15' WHEN o.d BETWEEN 16 AND 30 THEN '2. 16 A 30'
      WHEN o.d BETWEEN 31 AND 45 THEN '3. 31 A 45' WHEN o.d BETWEEN 46 AND 65 THEN '4. 46 A 65' ELSE '5. SEM FAIXA' END
    WHEN c.cd_banco = 74 THEN CASE WHEN o.d < 91 THEN '5. SEM FAIXA' WHEN o.d BETWEEN 91 AND 120 THEN '1. 91 A 120'
      WHEN o.d BETWEEN 121 AND 180 THEN '2. 121 A 180' WHEN o.d BETWEEN 181 AND 360 THEN '3. 181 A 360'
      WHEN o.d BETWEEN 361 AND 540 THEN '4. 361 A 540' WHEN o.d BETWEEN 541 AND 720 THEN '5. 541 A 720'
      WHEN o.d BETWEEN 721 AND 1080 THEN '6. 721 A 1080' WHEN o.d BETWEEN 1081 AND 2190 THEN '7. 1081 A 2190'
      WHEN o.d > 2190 THEN '8. 2190' END
    ELSE CASE WHEN o.d <= 66 THEN '1. ATE 66' WHEN o.d BETWEEN 67 AND 90 THEN '2. 66 A 90'
      WHEN o.d BETWEEN 91 AND 120 THEN '3. 91 A 120' WHEN o.d BETWEEN 121 AND 180 THEN '4. 121 A 180'
      WHEN o.d BETWEEN 181 AND 360 THEN '5. 181 A 360' WHEN o.d BETWEEN 361 AND 540 THEN '6. 361 A 540'
      WHEN o.d BETWEEN 541 AND 720 THEN '7. 541 A 720' WHEN o.d BETWEEN 721 AND 1080 THEN '8. 721 A 1080'
      WHEN o.d BETWEEN 1081 AND 2190 THEN '9. 1081 A 2190' WHEN o.d > 2190 THEN '10. MAIOR 2190' END
  END AS faixa,
  rk.telefone, CASE rk.confirmado WHEN 1 THEN 'CONFIRMADO' WHEN 0 THEN 'NÃO CONFIRMADO' END AS status_telefone,
  CAST(rk.prioridade AS INTEGER) AS prioridade
FROM c JOIN rk ON rk.cd_contrato = c.cd_contrato
LEFT JOIN o ON o.cd_contrato = c.cd_contrato
