-- Days since each schema-B contract's oldest unpaid instalment.
SELECT c.cd_contrato, o.v AS vencimento_mais_antigo, CAST(DATE '2024-06-28' - o.v AS INTEGER) AS dias_atraso
FROM cadcontrato c LEFT JOIN (SELECT cd_contrato, min(data_vencimento) AS v FROM cadprestacao WHERE data_pagamento = DATE '0001-01-01' AND data_vencimento IS NOT NULL GROUP BY cd_contrato) o ON o.cd_contrato = c.cd_contrato
