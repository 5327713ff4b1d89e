-- Aging band and stock class of every schema-B contract.
WITH c AS (
  SELECT c.cd_contrato, c.cd_banco, CAST(DATE '2024-06-28' - o.v AS INTEGER) AS d
  FROM cadcontrato c LEFT JOIN (SELECT cd_contrato, min(data_vencimento) AS v FROM cadprestacao WHERE data_pagamento = DATE '0001-01-01' AND data_vencimento IS NOT NULL GROUP BY cd_contrato) o ON o.cd_contrato = c.cd_contrato
)
SELECT cd_contrato, cd_banco, d AS dias_atraso, CASE WHEN d IS NULL THEN NULL WHEN cd_banco = 73 THEN CASE WHEN d BETWEEN 7 AND 15 THEN '1. 7 A 15' WHEN d BETWEEN 16 AND 30 THEN '2. 16 A 30' WHEN d BETWEEN 31 AND 45 THEN '3. 31 A 45' WHEN d BETWEEN 46 AND 65 THEN '4. 46 A 65' ELSE '5. SEM FAIXA' END WHEN cd_banco = 74 THEN CASE WHEN d < 91 THEN '5. SEM FAIXA' WHEN d BETWEEN 91 AND 120 THEN '1. 91 A 120' WHEN d BETWEEN 121 AND 180 THEN '2. 121 A 180' WHEN d BETWEEN 181 AND 360 THEN '3. 181 A 360' WHEN d BETWEEN 361 AND 540 THEN '4. 361 A 540' WHEN d BETWEEN 541 AND 720 THEN '5. 541 A 720' WHEN d BETWEEN 721 AND 1080 THEN '6. 721 A 1080' WHEN d BETWEEN 1081 AND 2190 THEN '7. 1081 A 2190' WHEN d > 2190 THEN '8. 2190' END WHEN cd_banco = 75 THEN CASE WHEN d <= 66 THEN '1. ATE 66' WHEN d BETWEEN 67 AND 90 THEN '2. 66 A 90' WHEN d BETWEEN 91 AND 120 THEN '3. 91 A 120' WHEN d BETWEEN 121 AND 180 THEN '4. 121 A 180' WHEN d BETWEEN 181 AND 360 THEN '5. 181 A 360' WHEN d BETWEEN 361 AND 540 THEN '6. 361 A 540' WHEN d BETWEEN 541 AND 720 THEN '7. 541 A 720' WHEN d BETWEEN 721 AND 1080 THEN '8. 721 A 1080' WHEN d BETWEEN 1081 AND 2190 THEN '9. 1081 A 2190' WHEN d > 2190 THEN '10. MAIOR 2190' END END AS faixa, CASE WHEN d IS NULL THEN NULL WHEN cd_banco = 73 THEN CASE WHEN d BETWEEN 7 AND 30 THEN '1. BK1' WHEN d BETWEEN 31 AND 65 THEN '2. BK2' ELSE '3. SEM BUCKET' END WHEN cd_banco IN (74, 75) THEN CASE WHEN d BETWEEN 0 AND 540 THEN '1. ATIVA ATE 540' WHEN d > 540 THEN '2. WO ACIMA 540' END END AS classe_estoque
FROM c
