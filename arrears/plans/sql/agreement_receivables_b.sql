-- Agreement instalments of schema B as of 2024-06-28 by portfolio, agreement status and due week.
SELECT cd_banco, status, CAST(date_trunc('week', data_vencimento) AS DATE) AS semana, count(*) AS parcelas,
  CAST(coalesce(sum(valor), 0) AS DECIMAL(28, 2)) AS previsto,
  CAST(coalesce(sum(CASE WHEN data_pagamento <= DATE '2024-06-28' THEN valor END), 0) AS DECIMAL(28, 2)) AS recebido,
  CAST(coalesce(sum(CASE WHEN (data_pagamento IS NULL OR data_pagamento > DATE '2024-06-28') AND data_vencimento < DATE '2024-06-28' THEN valor END), 0) AS DECIMAL(28, 2)) AS vencido,
  CAST(coalesce(sum(CASE WHEN (data_pagamento IS NULL OR data_pagamento > DATE '2024-06-28') AND (data_vencimento IS NULL OR data_vencimento >= DATE '2024-06-28') THEN valor END), 0) AS DECIMAL(28, 2)) AS a_vencer
FROM cadacordoparcela JOIN cadacordo USING (cd_acordo) JOIN cadcontrato USING (cd_contrato)
WHERE dt_acordo IS NULL OR CAST(dt_acordo AS DATE) <= DATE '2024-06-28'
GROUP BY ALL
