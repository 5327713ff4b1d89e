-- Contacts, agreements and payments of every person in time order, over the decrypted tax ids in view mensagem_texto.
WITH a AS (
  SELECT id_contr, lpad(d, greatest(11, length(d))::INTEGER, '0') AS cpf
  FROM (SELECT id_contr, regexp_replace(cpf, '[^0-9]', '', 'g') AS d FROM contrato) x WHERE d <> ''
), b AS (
  SELECT cd_contrato, lpad(d, greatest(11, length(d))::INTEGER, '0') AS cpf
  FROM (SELECT cd_contrato, regexp_replace(cpf, '[^0-9]', '', 'g') AS d FROM cadcontrato) x WHERE d <> ''
), m AS (
  SELECT id_message, lpad(d, greatest(11, length(d))::INTEGER, '0') AS cpf
  FROM (SELECT id_message, regexp_replace(cpf, '[^0-9]', '', 'g') AS d FROM mensagem_texto) x WHERE d <> ''
), linhas AS (
  SELECT cpf, data AS momento, 'EVENTO_A' AS tipo, id_contr AS id, codigo FROM historico JOIN a USING (id_contr)
  UNION SELECT cpf, data_hora, 'EVENTO_B', cd_contrato, cd_evento FROM cadacionamento JOIN b USING (cd_contrato)
  UNION SELECT cpf, sent_date, 'MENSAGEM', id_message, NULL FROM mensagem JOIN m USING (id_message)
  UNION SELECT cpf, dt_acordo, 'ACORDO_A', id_acordo, NULL FROM acordo JOIN a USING (id_contr)
  UNION SELECT cpf, p.dt_acordo, 'ACORDO_B', cd_acordo, NULL
        FROM cadacordoparcela p JOIN cadacordo c USING (cd_acordo) JOIN b USING (cd_contrato)
  UNION SELECT cpf, dia, 'PAGAMENTO_A', id_acordo, NULL
        FROM (SELECT id_contr, id_acordo, unnest(datas_pagamento)::TIMESTAMP AS dia FROM acordo) x JOIN a USING (id_contr)
  UNION SELECT cpf, p.data_pagamento, 'PAGAMENTO_B', p.id_parcela_acordo, NULL
        FROM cadacordoparcela p JOIN cadacordo c USING (cd_acordo) JOIN b USING (cd_contrato)
)
SELECT cpf, row_number() OVER (PARTITION BY cpf ORDER BY momento, tipo, id, codigo)::INTEGER AS ordem, momento, tipo, id, codigo
FROM linhas WHERE momento IS NOT NULL
