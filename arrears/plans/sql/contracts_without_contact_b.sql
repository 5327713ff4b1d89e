-- Active schema-B contracts with no usable phone and no e-mail.
SELECT c.cd_contrato, c.cpf, c.nome, c.cd_banco, CAST(DATE '2024-06-28' - o.v AS INTEGER) AS dias_atraso,
       coalesce((SELECT count(*) FROM cadcontato f WHERE f.cd_contrato = c.cd_contrato AND f.canal = 'FONE'), 0) AS fones_inativos
FROM cadcontrato c LEFT JOIN (SELECT cd_contrato, min(data_vencimento) AS v FROM cadprestacao WHERE data_pagamento = DATE '0001-01-01' AND data_vencimento IS NOT NULL GROUP BY cd_contrato) o ON o.cd_contrato = c.cd_contrato
WHERE c.ativo = 1 AND c.cd_banco IN (73, 74, 75)
  AND NOT EXISTS (SELECT 1 FROM cadcontato f WHERE f.cd_contrato = c.cd_contrato AND (
        (f.canal = 'FONE' AND f.ativo = 1 AND f.bom = 1 AND f.ddd IS NOT NULL AND f.numero IS NOT NULL)
        OR (f.canal = 'EMAIL' AND regexp_replace(f.endereco, '^\s+|\s+$', '', 'g') <> '')))
