-- Schema-B contracts counted by aging band on 2024-05-29 and on 2024-06-28, days past due recomputed as of each date.
WITH c AS (SELECT cd_contrato, cd_banco FROM cadcontrato WHERE cd_banco IN (73, 74, 75)),
a AS (SELECT cd_contrato, CAST(DATE '2024-05-29' - min(data_vencimento) AS INTEGER) AS d FROM cadprestacao
  WHERE data_vencimento IS NOT NULL AND (data_pagamento = DATE '0001-01-01' OR data_pagamento > DATE '2024-05-29')
  GROUP BY cd_contrato),
b AS (SELECT cd_contrato, CAST(DATE '2024-06-28' - min(data_vencimento) AS INTEGER) AS d FROM cadprestacao
  WHERE data_vencimento IS NOT NULL AND (data_pagamento = DATE '0001-01-01' OR data_pagamento > DATE '2024-06-28')
  GROUP BY cd_contrato)
SELECT c.cd_banco, DATE '2024-05-29' AS inicio, DATE '2024-06-28' AS fim,
  CASE WHEN a.d IS NULL THEN 'SEM PARCELA ABERTA'
    WHEN c.cd_banco = 73 THEN CASE WHEN a.d BETWEEN 7 AND 15 THEN '1. 7 A 15' WHEN a.d BETWEEN 16 AND 30 THEN '2. 16 A 30'
      WHEN a.d BETWEEN 31 AND 45 THEN '3. 31 A 45' WHEN a.d BETWEEN 46 AND 65 THEN '4. 46 A 65' ELSE '5. SEM FAIXA' END
    WHEN c.cd_banco = 74 THEN CASE WHEN a.d < 91 THEN '5. SEM FAIXA' WHEN a.d BETWEEN 91 AND 120 THEN '1. 91 A 120'
      WHEN a.d BETWEEN 121 AND 180 THEN '2. 121 A 180' WHEN a.d BETWEEN 181 AND 360 THEN '3. 181 A 360'
      WHEN a.d BETWEEN 361 AND 540 THEN '4. 361 A 540' WHEN a.d BETWEEN 541 AND 720 THEN '5. 541 A 720'
      WHEN a.d BETWEEN 721 AND 1080 THEN '6. 721 A 1080' WHEN a.d BETWEEN 1081 AND 2190 THEN '7. 1081 A 2190'
      ELSE '8. 2190' END
    ELSE CASE WHEN a.d <= 66 THEN '1. ATE 66' WHEN a.d BETWEEN 67 AND 90 THEN '2. 66 A 90'
      WHEN a.d BETWEEN 91 AND 120 THEN '3. 91 A 120' WHEN a.d BETWEEN 121 AND 180 THEN '4. 121 A 180'
      WHEN a.d BETWEEN 181 AND 360 THEN '5. 181 A 360' WHEN a.d BETWEEN 361 AND 540 THEN '6. 361 A 540'
      WHEN a.d BETWEEN 541 AND 720 THEN '7. 541 A 720' WHEN a.d BETWEEN 721 AND 1080 THEN '8. 721 A 1080'
      WHEN a.d BETWEEN 1081 AND 2190 THEN '9. 1081 A 2190' ELSE '10. MAIOR 2190' END
  END AS faixa_inicio,
  CASE WHEN b.d IS NULL THEN 'SEM PARCELA ABERTA'
    WHEN c.cd_banco = 73 THEN CASE WHEN b.d BETWEEN 7 AND 15 THEN '1. 7 A 15' WHEN b.d BETWEEN 16 AND 30 THEN '2. 16 A 30'
      WHEN b.d BETWEEN 31 AND 45 THEN '3. 31 A 45' WHEN b.d BETWEEN 46 AND 65 THEN '4. 46 A 65' ELSE '5. SEM FAIXA' END
    WHEN c.cd_banco = 74 THEN CASE WHEN b.d < 91 THEN '5. SEM FAIXA' WHEN b.d BETWEEN 91 AND 120 THEN '1. 91 A 120'
      WHEN b.d BETWEEN 121 AND 180 THEN '2. 121 A 180' WHEN b.d BETWEEN 181 AND 360 THEN '3. 181 A 360'
      WHEN b.d BETWEEN 361 AND 540 THEN '4. 361 A 540' WHEN b.d BETWEEN 541 AND 720 THEN '5. 541 A 720'
      WHEN b.d BETWEEN 721 AND 1080 THEN '6. 721 A 1080' WHEN b.d BETWEEN 1081 AND 2190 THEN '7. 1081 A 2190'
      ELSE '8. 2190' END
    ELSE CASE WHEN b.d <= 66 THEN '1. ATE 66' WHEN b.d BETWEEN 67 AND 90 THEN '2. 66 A 90'
      WHEN b.d BETWEEN 91 AND 120 THEN '3. 91 A 120' WHEN b.d BETWEEN 121 AND 180 THEN '4. 121 A 180'
      WHEN b.d BETWEEN 181 AND 360 THEN '5. 181 A 360' WHEN b.d BETWEEN 361 AND 540 THEN '6. 361 A 540'
      WHEN b.d BETWEEN 541 AND 720 THEN '7. 541 A 720' WHEN b.d BETWEEN 721 AND 1080 THEN '8. 721 A 1080'
      WHEN b.d BETWEEN 1081 AND 2190 THEN '9. 1081 A 2190' ELSE '10. MAIOR 2190' END
  END AS faixa_fim,
  count(*) AS contratos
FROM c LEFT JOIN a ON a.cd_contrato = c.cd_contrato LEFT JOIN b ON b.cd_contrato = c.cd_contrato
GROUP BY ALL
