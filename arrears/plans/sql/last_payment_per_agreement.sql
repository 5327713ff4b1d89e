-- Latest payment date and payment count of every agreement.
SELECT id_acordo, list_max(list_filter(datas_pagamento, lambda x: x IS NOT NULL)) AS ultimo_pagamento,
       CAST(len(list_filter(datas_pagamento, lambda x: x IS NOT NULL)) AS INTEGER) AS pagamentos
FROM acordo
