-- Each contract's confirmed unblocked mobile with the latest contact.
SELECT c.id_contr, b.id_tel, b.telefone, b.data_ult_cpc
FROM contrato c JOIN (SELECT k, id_tel, ddd || numero AS telefone, data_ult_cpc FROM (SELECT p.*, row_number() OVER (PARTITION BY p.k ORDER BY p.data_ult_cpc DESC, p.id_tel) AS rn FROM (SELECT t.*, NULLIF(regexp_replace(t.cpf, '[^0-9]', '', 'g'), '') AS k FROM telefone t WHERE t.status = 0 AND t.data_ult_cpc IS NOT NULL AND length(t.ddd || t.numero) = 11 AND TRY_CAST(left(t.numero, 1) AS INTEGER) BETWEEN 6 AND 9) p WHERE p.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, ddd, numero FROM telefone_bloqueado) b WHERE b.k = p.k AND b.ddd = p.ddd AND b.numero = p.numero)) x WHERE rn = 1) b ON b.k = NULLIF(regexp_replace(c.cpf, '[^0-9]', '', 'g'), '')
