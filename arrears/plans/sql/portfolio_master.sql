-- Daily master base of schema-B contracts in stock (run date 2024-06-28).
WITH c AS (
  SELECT * FROM cadcontrato
  WHERE cd_banco IN (73, 74, 75) AND (ativo = 1 OR CAST(dt_hora_retomada AS DATE) = DATE '2024-06-28')
), o AS (
  SELECT cd_contrato, CAST(DATE '2024-06-28' - min(data_vencimento) AS INTEGER) AS d
  FROM cadprestacao WHERE data_pagamento = DATE '0001-01-01' AND data_vencimento IS NOT NULL GROUP BY cd_contrato
), cur AS (
  SELECT DISTINCT cd_contrato, numero_prestacao, data_vencimento, valor_principal FROM cadprestacao
  WHERE data_pagamento = DATE '0001-01-01' AND data_vencimento BETWEEN DATE '2024-06-12' AND DATE '2024-07-14'
), ph AS (
  SELECT *, ddd || numero AS telefone,
         row_number() OVER (PARTITION BY cd_contrato, ddd || numero
           ORDER BY (dt_ult_cpc IS NULL), CASE WHEN confirmado = 1 THEN 0 ELSE 1 END, pontuacao DESC NULLS LAST,
                    dt_ult_cpc DESC NULLS LAST, cd_tipo_fone NULLS LAST) AS dn
  FROM cadcontato WHERE canal = 'FONE' AND ddd IS NOT NULL AND numero IS NOT NULL
), top_ph AS (
  SELECT cd_contrato, telefone, CASE cd_tipo_fone WHEN 3 THEN 'CELULAR' WHEN 1 THEN 'FIXO' WHEN 2 THEN 'COMERCIAL' END AS tipo
  FROM (SELECT *, row_number() OVER (PARTITION BY cd_contrato
          ORDER BY (dt_ult_cpc IS NULL), CASE WHEN confirmado = 1 THEN 0 ELSE 1 END, pontuacao DESC NULLS LAST, telefone) AS rk
        FROM ph WHERE dn = 1) x
  WHERE rk = 1 AND cd_contrato IN (SELECT cd_contrato FROM c WHERE ativo = 1)
), em AS (
  SELECT cd_contrato, email FROM (
    SELECT cd_contrato, email, row_number() OVER (PARTITION BY cd_contrato ORDER BY ok DESC, email) AS rn
    FROM (SELECT cd_contrato, regexp_replace(endereco, '^\s+|\s+$', '', 'g') AS email, coalesce(bom = 1 AND confirmado = 1, false) AS ok
          FROM cadcontato WHERE canal = 'EMAIL' AND endereco IS NOT NULL) e
    WHERE email <> '') x WHERE rn = 1
), nx AS (
  SELECT cd_contrato, numero_prestacao, data_vencimento FROM (
    SELECT *, row_number() OVER (PARTITION BY cd_contrato
      ORDER BY CASE WHEN coalesce(data_pagamento = DATE '0001-01-01' AND data_vencimento BETWEEN DATE '2024-06-13' AND DATE '2024-07-13', false) THEN 0 ELSE 1 END,
               data_vencimento, numero_prestacao, valor_principal) AS rn
    FROM cadprestacao WHERE data_vencimento IS NOT NULL) x WHERE rn = 1
)
SELECT c.cd_contrato, c.contrato, c.cpf, c.nome, c.cd_banco, o.d AS dias_atraso,
  CASE WHEN o.d IS NULL THEN NULL
    WHEN c.cd_banco = 73 THEN CASE WHEN o.d BETWEEN 7 AND 15 THEN '1. 7 A 15' WHEN o.d BETWEEN 16 AND 30 THEN '2. 16 A 30'
      WHEN o.d BETWEEN 31 AND 45 THEN '3. 31 A 45' WHEN o.d BETWEEN 46 AND 65 THEN '4. 46 A 65' ELSE '5. SEM FAIXA' END
    WHEN c.cd_banco = 74 THEN CASE WHEN o.d < 91 THEN '5. SEM FAIXA' WHEN o.d BETWEEN 91 AND 120 THEN '1. 91 A 120'
      WHEN o.d BETWEEN 121 AND 180 THEN '2. 121 A 180' WHEN o.d BETWEEN 181 AND 360 THEN '3. 181 A 360'
      WHEN o.d BETWEEN 361 AND 540 THEN '4. 361 A 540' WHEN o.d BETWEEN 541 AND 720 THEN '5. 541 A 720'
      WHEN o.d BETWEEN 721 AND 1080 THEN '6. 721 A 1080' WHEN o.d BETWEEN 1081 AND 2190 THEN '7. 1081 A 2190'
      WHEN o.d > 2190 THEN '8. 2190' END
    ELSE CASE WHEN o.d <= 66 THEN '1. ATE 66' WHEN o.d BETWEEN 67 AND 90 THEN '2. 66 A 90'
      WHEN o.d BETWEEN 91 AND 120 THEN '3. 91 A 120' WHEN o.d BETWEEN 121 AND 180 THEN '4. 121 A 180'
      WHEN o.d BETWEEN 181 AND 360 THEN '5. 181 A 360' WHEN o.d BETWEEN 361 AND 540 THEN '6. 361 A 540'
      WHEN o.d BETWEEN 541 AND 720 THEN '7. 541 A 720' WHEN o.d BETWEEN 721 AND 1080 THEN '8. 721 A 1080'
      WHEN o.d BETWEEN 1081 AND 2190 THEN '9. 1081 A 2190' WHEN o.d > 2190 THEN '10. MAIOR 2190' END
  END AS faixa,
  CASE WHEN o.d IS NULL THEN NULL
    WHEN c.cd_banco = 73 THEN CASE WHEN o.d BETWEEN 7 AND 30 THEN '1. BK1' WHEN o.d BETWEEN 31 AND 65 THEN '2. BK2' ELSE '3. SEM BUCKET' END
    ELSE CASE WHEN o.d BETWEEN 0 AND 540 THEN '1. ATIVA ATE 540' WHEN o.d > 540 THEN '2. WO ACIMA 540' END
  END AS classe_estoque,
  cur.numero_prestacao AS prestacao_atual, cur.data_vencimento AS vencimento_atual, cur.valor_principal AS valor_atual,
  CAST(DATE '2024-06-28' - CAST(c.dt_ult_acionamento AS DATE) AS INTEGER) AS dias_sem_acionamento,
  CASE WHEN coalesce(c.cd_status_judicial <> 0, false) THEN 'SIM' ELSE 'NAO' END AS judicial,
  c.tramite_nome, top_ph.telefone, CASE WHEN top_ph.telefone IS NULL THEN 'SEM TELEFONE' ELSE top_ph.tipo END AS tipo_telefone, em.email,
  nx.numero_prestacao AS proxima_prestacao, nx.data_vencimento AS proximo_vencimento
FROM c LEFT JOIN o ON o.cd_contrato = c.cd_contrato
LEFT JOIN cur ON cur.cd_contrato = c.cd_contrato
LEFT JOIN top_ph ON top_ph.cd_contrato = c.cd_contrato
LEFT JOIN em ON em.cd_contrato = c.cd_contrato
LEFT JOIN nx ON nx.cd_contrato = c.cd_contrato
