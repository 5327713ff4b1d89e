-- Distinct schema-B instalments with a due date, the unpaid sentinel turned into a flag.
SELECT cd_contrato, numero_prestacao, valor_principal, upper(regexp_replace(codigo_produto, '^\s+|\s+$', '', 'g')) AS codigo_produto, data_vencimento,
  CASE WHEN data_pagamento IS NULL THEN NULL ELSE data_pagamento <> DATE '0001-01-01' END AS pago,
  CASE WHEN data_pagamento <> DATE '0001-01-01' THEN data_pagamento END AS data_pago
FROM (SELECT DISTINCT * FROM cadprestacao) r
WHERE data_vencimento IS NOT NULL
