-- Phones not blocked under their own owner.
SELECT t.id_tel, t.cpf, t.ddd, t.numero, t.status, t.data_ult_cpc FROM telefone t
WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, ddd, numero FROM telefone_bloqueado) b WHERE b.k = NULLIF(regexp_replace(t.cpf, '[^0-9]', '', 'g'), '') AND b.ddd = t.ddd AND b.numero = t.numero)
