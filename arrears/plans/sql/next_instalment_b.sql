-- The instalment to collect next per schema-B contract.
WITH r AS (
  SELECT cd_contrato, numero_prestacao, data_vencimento, valor_principal,
         coalesce(data_pagamento = DATE '0001-01-01' AND data_vencimento BETWEEN DATE '2024-06-13' AND DATE '2024-07-13', false) AS na_janela
  FROM cadprestacao WHERE data_vencimento IS NOT NULL
), x AS (
  SELECT *, row_number() OVER (PARTITION BY cd_contrato ORDER BY CASE WHEN na_janela THEN 0 ELSE 1 END,
         data_vencimento, numero_prestacao, valor_principal) AS rn FROM r
)
SELECT cd_contrato, numero_prestacao, data_vencimento, valor_principal, na_janela FROM x WHERE rn = 1
