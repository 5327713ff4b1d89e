-- State name of every contract's state code, both schemas.
SELECT 'A' AS origem, id_contr AS id_contrato, uf, coalesce(CASE upper(trim(uf)) WHEN 'AC' THEN 'ACRE' WHEN 'AL' THEN 'ALAGOAS' WHEN 'AP' THEN 'AMAPA' WHEN 'AM' THEN 'AMAZONAS' WHEN 'BA' THEN 'BAHIA' WHEN 'CE' THEN 'CEARA' WHEN 'DF' THEN 'DISTRITO FEDERAL' WHEN 'ES' THEN 'ESPIRITO SANTO' WHEN 'GO' THEN 'GOIAS' WHEN 'MA' THEN 'MARANHAO' WHEN 'MT' THEN 'MATO GROSSO' WHEN 'MS' THEN 'MATO GROSSO DO SUL' WHEN 'MG' THEN 'MINAS GERAIS' WHEN 'PA' THEN 'PARA' WHEN 'PB' THEN 'PARAIBA' WHEN 'PR' THEN 'PARANA' WHEN 'PE' THEN 'PERNAMBUCO' WHEN 'PI' THEN 'PIAUI' WHEN 'RJ' THEN 'RIO DE JANEIRO' WHEN 'RN' THEN 'RIO GRANDE DO NORTE' WHEN 'RS' THEN 'RIO GRANDE DO SUL' WHEN 'RO' THEN 'RONDONIA' WHEN 'RR' THEN 'RORAIMA' WHEN 'SC' THEN 'SANTA CATARINA' WHEN 'SP' THEN 'SAO PAULO' WHEN 'SE' THEN 'SERGIPE' WHEN 'TO' THEN 'TOCANTINS' END, 'INDEFINIDO') AS uf_nome FROM contrato
UNION ALL
SELECT 'B', cd_contrato, uf_operacao, coalesce(CASE upper(trim(uf_operacao)) WHEN 'AC' THEN 'ACRE' WHEN 'AL' THEN 'ALAGOAS' WHEN 'AP' THEN 'AMAPA' WHEN 'AM' THEN 'AMAZONAS' WHEN 'BA' THEN 'BAHIA' WHEN 'CE' THEN 'CEARA' WHEN 'DF' THEN 'DISTRITO FEDERAL' WHEN 'ES' THEN 'ESPIRITO SANTO' WHEN 'GO' THEN 'GOIAS' WHEN 'MA' THEN 'MARANHAO' WHEN 'MT' THEN 'MATO GROSSO' WHEN 'MS' THEN 'MATO GROSSO DO SUL' WHEN 'MG' THEN 'MINAS GERAIS' WHEN 'PA' THEN 'PARA' WHEN 'PB' THEN 'PARAIBA' WHEN 'PR' THEN 'PARANA' WHEN 'PE' THEN 'PERNAMBUCO' WHEN 'PI' THEN 'PIAUI' WHEN 'RJ' THEN 'RIO DE JANEIRO' WHEN 'RN' THEN 'RIO GRANDE DO NORTE' WHEN 'RS' THEN 'RIO GRANDE DO SUL' WHEN 'RO' THEN 'RONDONIA' WHEN 'RR' THEN 'RORAIMA' WHEN 'SC' THEN 'SANTA CATARINA' WHEN 'SP' THEN 'SAO PAULO' WHEN 'SE' THEN 'SERGIPE' WHEN 'TO' THEN 'TOCANTINS' END, 'INDEFINIDO') FROM cadcontrato
