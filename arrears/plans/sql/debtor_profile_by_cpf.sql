-- Per tax id, nine profile fields filled column by column from schema A, then B.
WITH 
a AS (
  SELECT * FROM (
    SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS cpf, id_contr, num_contrato, nome, id_carteira, principal, uf, saldo_att,
           CAST(DATE '2024-06-28' - prim_venc_original AS INTEGER) AS d,
           row_number() OVER (PARTITION BY NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') ORDER BY id_contr) AS rn
    FROM contrato WHERE id_carteira BETWEEN 110 AND 115) x WHERE rn = 1 AND cpf IS NOT NULL
), b AS (
  SELECT * FROM (
    SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS cpf, cd_contrato, contrato, nome, cd_banco, dias_atraso, vl_contrato, uf_operacao,
           row_number() OVER (PARTITION BY NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') ORDER BY cd_contrato) AS rn
    FROM cadcontrato WHERE cd_banco IN (73, 74, 75)) x WHERE rn = 1 AND cpf IS NOT NULL
), prof AS (
  SELECT coalesce(a.cpf, b.cpf) AS cpf,
         coalesce(CASE a.id_carteira WHEN 110 THEN 'AMIGAVEL' WHEN 111 THEN 'CONTENCIOSO' WHEN 112 THEN 'CARRINHO ABANDONADO' WHEN 113 THEN 'PJ AMIGAVEL' WHEN 114 THEN 'PJ CONTENCIOSO' WHEN 115 THEN 'ULTRA' WHEN 140 THEN 'MAGALU - TELECOBRANCA' END, CASE b.cd_banco WHEN 73 THEN 'E&F AMIGAVEL' WHEN 74 THEN 'E&F CONTENCIOSO SG' WHEN 75 THEN 'E&F CONTENCIOSO CG' END) AS segmento,
         coalesce(a.num_contrato, b.contrato) AS contrato,
         coalesce(a.id_contr, b.cd_contrato) AS id_contrato,
         coalesce(a.nome, b.nome) AS nome,
         coalesce(a.d, b.dias_atraso) AS dias_atraso,
         coalesce(CASE WHEN a.d IS NOT NULL THEN CASE WHEN a.id_carteira = 110 AND a.d >= 61 THEN 'BK-3' WHEN a.d BETWEEN 7 AND 30 THEN 'BK-1' WHEN a.d BETWEEN 31 AND 60 THEN 'BK-2' WHEN a.d BETWEEN 61 AND 90 THEN 'BK-3' WHEN a.d BETWEEN 91 AND 120 THEN 'A2' WHEN a.d BETWEEN 121 AND 180 THEN 'A3' WHEN a.d BETWEEN 181 AND 360 THEN 'A4' WHEN a.d BETWEEN 361 AND 540 THEN 'A5' WHEN a.d BETWEEN 541 AND 720 THEN 'W1' WHEN a.d BETWEEN 721 AND 1080 THEN 'W2' WHEN a.d BETWEEN 1081 AND 1800 THEN 'W3' WHEN a.d BETWEEN 1801 AND 2190 THEN 'W4' WHEN a.d >= 2191 THEN 'W5' ELSE 'INDEFINIDO' END END, CASE WHEN b.dias_atraso IS NULL THEN NULL WHEN b.cd_banco = 73 THEN CASE WHEN b.dias_atraso BETWEEN 7 AND 15 THEN '1. 7 A 15' WHEN b.dias_atraso BETWEEN 16 AND 30 THEN '2. 16 A 30' WHEN b.dias_atraso BETWEEN 31 AND 45 THEN '3. 31 A 45' WHEN b.dias_atraso BETWEEN 46 AND 65 THEN '4. 46 A 65' ELSE '5. SEM FAIXA' END WHEN b.cd_banco = 74 THEN CASE WHEN b.dias_atraso < 91 THEN '5. SEM FAIXA' WHEN b.dias_atraso BETWEEN 91 AND 120 THEN '1. 91 A 120' WHEN b.dias_atraso BETWEEN 121 AND 180 THEN '2. 121 A 180' WHEN b.dias_atraso BETWEEN 181 AND 360 THEN '3. 181 A 360' WHEN b.dias_atraso BETWEEN 361 AND 540 THEN '4. 361 A 540' WHEN b.dias_atraso BETWEEN 541 AND 720 THEN '5. 541 A 720' WHEN b.dias_atraso BETWEEN 721 AND 1080 THEN '6. 721 A 1080' WHEN b.dias_atraso BETWEEN 1081 AND 2190 THEN '7. 1081 A 2190' WHEN b.dias_atraso > 2190 THEN '8. 2190' END WHEN b.cd_banco = 75 THEN CASE WHEN b.dias_atraso <= 66 THEN '1. ATE 66' WHEN b.dias_atraso BETWEEN 67 AND 90 THEN '2. 66 A 90' WHEN b.dias_atraso BETWEEN 91 AND 120 THEN '3. 91 A 120' WHEN b.dias_atraso BETWEEN 121 AND 180 THEN '4. 121 A 180' WHEN b.dias_atraso BETWEEN 181 AND 360 THEN '5. 181 A 360' WHEN b.dias_atraso BETWEEN 361 AND 540 THEN '6. 361 A 540' WHEN b.dias_atraso BETWEEN 541 AND 720 THEN '7. 541 A 720' WHEN b.dias_atraso BETWEEN 721 AND 1080 THEN '8. 721 A 1080' WHEN b.dias_atraso BETWEEN 1081 AND 2190 THEN '9. 1081 A 2190' WHEN b.dias_atraso > 2190 THEN '10. MAIOR 2190' END END) AS faixa,
         coalesce(a.principal, b.vl_contrato) AS principal,
         coalesce(CASE WHEN a.cpf IS NOT NULL THEN coalesce(CASE upper(trim(a.uf)) WHEN 'AC' THEN 'ACRE' WHEN 'AL' THEN 'ALAGOAS' WHEN 'AP' THEN 'AMAPA' WHEN 'AM' THEN 'AMAZONAS' WHEN 'BA' THEN 'BAHIA' WHEN 'CE' THEN 'CEARA' WHEN 'DF' THEN 'DISTRITO FEDERAL' WHEN 'ES' THEN 'ESPIRITO SANTO' WHEN 'GO' THEN 'GOIAS' WHEN 'MA' THEN 'MARANHAO' WHEN 'MT' THEN 'MATO GROSSO' WHEN 'MS' THEN 'MATO GROSSO DO SUL' WHEN 'MG' THEN 'MINAS GERAIS' WHEN 'PA' THEN 'PARA' WHEN 'PB' THEN 'PARAIBA' WHEN 'PR' THEN 'PARANA' WHEN 'PE' THEN 'PERNAMBUCO' WHEN 'PI' THEN 'PIAUI' WHEN 'RJ' THEN 'RIO DE JANEIRO' WHEN 'RN' THEN 'RIO GRANDE DO NORTE' WHEN 'RS' THEN 'RIO GRANDE DO SUL' WHEN 'RO' THEN 'RONDONIA' WHEN 'RR' THEN 'RORAIMA' WHEN 'SC' THEN 'SANTA CATARINA' WHEN 'SP' THEN 'SAO PAULO' WHEN 'SE' THEN 'SERGIPE' WHEN 'TO' THEN 'TOCANTINS' END, 'INDEFINIDO') END, CASE WHEN b.cpf IS NOT NULL THEN coalesce(CASE upper(trim(b.uf_operacao)) WHEN 'AC' THEN 'ACRE' WHEN 'AL' THEN 'ALAGOAS' WHEN 'AP' THEN 'AMAPA' WHEN 'AM' THEN 'AMAZONAS' WHEN 'BA' THEN 'BAHIA' WHEN 'CE' THEN 'CEARA' WHEN 'DF' THEN 'DISTRITO FEDERAL' WHEN 'ES' THEN 'ESPIRITO SANTO' WHEN 'GO' THEN 'GOIAS' WHEN 'MA' THEN 'MARANHAO' WHEN 'MT' THEN 'MATO GROSSO' WHEN 'MS' THEN 'MATO GROSSO DO SUL' WHEN 'MG' THEN 'MINAS GERAIS' WHEN 'PA' THEN 'PARA' WHEN 'PB' THEN 'PARAIBA' WHEN 'PR' THEN 'PARANA' WHEN 'PE' THEN 'PERNAMBUCO' WHEN 'PI' THEN 'PIAUI' WHEN 'RJ' THEN 'RIO DE JANEIRO' WHEN 'RN' THEN 'RIO GRANDE DO NORTE' WHEN 'RS' THEN 'RIO GRANDE DO SUL' WHEN 'RO' THEN 'RONDONIA' WHEN 'RR' THEN 'RORAIMA' WHEN 'SC' THEN 'SANTA CATARINA' WHEN 'SP' THEN 'SAO PAULO' WHEN 'SE' THEN 'SERGIPE' WHEN 'TO' THEN 'TOCANTINS' END, 'INDEFINIDO') END) AS uf,
         TRY_CAST(TRY_CAST(replace(a.saldo_att, ',', '.') AS DECIMAL(38, 10)) AS DECIMAL(18, 2)) AS saldo_att
  FROM a FULL OUTER JOIN b ON a.cpf = b.cpf
)
SELECT * FROM prof
