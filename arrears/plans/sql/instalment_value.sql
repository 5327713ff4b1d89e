-- Instalment value (half up, six decimals) and payment deadline of every agreement.
WITH a AS (SELECT id_acordo, num_parcelas AS n, CAST(total * 100 AS HUGEINT) AS c, venc_parc_aberto FROM acordo)
SELECT id_acordo,
       CASE WHEN n IS NULL OR n = 0 THEN NULL
            ELSE CAST(CAST(sign(c) * sign(n) * ((2 * abs(c) * 10000 + abs(n)) // (2 * abs(n))) AS DECIMAL(28, 0))
                      * CAST('0.000001' AS DECIMAL(7, 6)) AS DECIMAL(22, 6)) END AS valor_parcela,
       CAST(venc_parc_aberto AS DATE) + 12 AS prazo_pagamento
FROM a
