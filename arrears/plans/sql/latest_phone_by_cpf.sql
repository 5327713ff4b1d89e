-- Every schema-A contract with its person's latest-contact phone.
SELECT c.id_contr, p.id_tel, p.ddd, p.numero, p.telefone, p.data_ult_cpc
FROM contrato c LEFT JOIN (SELECT k, id_tel, ddd, numero, ddd || numero AS telefone, data_ult_cpc FROM (SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, id_tel, ddd, numero, data_ult_cpc, row_number() OVER (PARTITION BY NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') ORDER BY data_ult_cpc DESC NULLS LAST, id_tel) AS rn FROM telefone) x WHERE rn = 1 AND k IS NOT NULL) p ON p.k = NULLIF(regexp_replace(c.cpf, '[^0-9]', '', 'g'), '')
