-- Portfolio-112 base with aging band, state, latest phone and new-today flag.
WITH c AS (
  SELECT *, NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, CAST(DATE '2024-06-28' - prim_venc_original AS INTEGER) AS d
  FROM contrato WHERE id_carteira = 112 AND status <> 8
), p AS (SELECT k, id_tel, ddd, numero, ddd || numero AS telefone, data_ult_cpc FROM (SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, id_tel, ddd, numero, data_ult_cpc, row_number() OVER (PARTITION BY NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') ORDER BY data_ult_cpc DESC NULLS LAST, id_tel) AS rn FROM telefone) x WHERE rn = 1 AND k IS NOT NULL)
SELECT c.id_contr, c.num_contrato, c.cpf, c.nome,
       CASE c.status WHEN 0 THEN 'EM COBRANCA' WHEN 4 THEN 'EM ACORDO' WHEN 5 THEN 'ACORDO EM ATRASO' END AS status_contrato,
       c.principal, c.prim_venc_original, c.d AS dias_atraso, CASE WHEN c.id_carteira = 110 AND c.d >= 61 THEN 'BK-3' WHEN c.d BETWEEN 7 AND 30 THEN 'BK-1' WHEN c.d BETWEEN 31 AND 60 THEN 'BK-2' WHEN c.d BETWEEN 61 AND 90 THEN 'BK-3' WHEN c.d BETWEEN 91 AND 120 THEN 'A2' WHEN c.d BETWEEN 121 AND 180 THEN 'A3' WHEN c.d BETWEEN 181 AND 360 THEN 'A4' WHEN c.d BETWEEN 361 AND 540 THEN 'A5' WHEN c.d BETWEEN 541 AND 720 THEN 'W1' WHEN c.d BETWEEN 721 AND 1080 THEN 'W2' WHEN c.d BETWEEN 1081 AND 1800 THEN 'W3' WHEN c.d BETWEEN 1801 AND 2190 THEN 'W4' WHEN c.d >= 2191 THEN 'W5' ELSE 'INDEFINIDO' END AS faixa, c.uf,
       coalesce(CASE upper(trim(c.uf)) WHEN 'AC' THEN 'ACRE' WHEN 'AL' THEN 'ALAGOAS' WHEN 'AP' THEN 'AMAPA' WHEN 'AM' THEN 'AMAZONAS' WHEN 'BA' THEN 'BAHIA' WHEN 'CE' THEN 'CEARA' WHEN 'DF' THEN 'DISTRITO FEDERAL' WHEN 'ES' THEN 'ESPIRITO SANTO' WHEN 'GO' THEN 'GOIAS' WHEN 'MA' THEN 'MARANHAO' WHEN 'MT' THEN 'MATO GROSSO' WHEN 'MS' THEN 'MATO GROSSO DO SUL' WHEN 'MG' THEN 'MINAS GERAIS' WHEN 'PA' THEN 'PARA' WHEN 'PB' THEN 'PARAIBA' WHEN 'PR' THEN 'PARANA' WHEN 'PE' THEN 'PERNAMBUCO' WHEN 'PI' THEN 'PIAUI' WHEN 'RJ' THEN 'RIO DE JANEIRO' WHEN 'RN' THEN 'RIO GRANDE DO NORTE' WHEN 'RS' THEN 'RIO GRANDE DO SUL' WHEN 'RO' THEN 'RONDONIA' WHEN 'RR' THEN 'RORAIMA' WHEN 'SC' THEN 'SANTA CATARINA' WHEN 'SP' THEN 'SAO PAULO' WHEN 'SE' THEN 'SERGIPE' WHEN 'TO' THEN 'TOCANTINS' END, 'INDEFINIDO') AS uf_nome, p.telefone, c.data_importacao,
       CASE WHEN CAST(c.data_importacao AS DATE) = DATE '2024-06-28' THEN 1 END AS novo
FROM c LEFT JOIN p ON p.k = c.k
