-- Phone and block pairs with the same area code and number.
SELECT t.id_tel, t.ddd, t.numero, t.cpf, b.cpf AS cpf_bloqueio,
       regexp_replace(coalesce(t.cpf, ''), '[^0-9]', '', 'g') = regexp_replace(coalesce(b.cpf, ''), '[^0-9]', '', 'g') AS mesmo_cpf, b.observacao, b.inclusao
FROM telefone t JOIN telefone_bloqueado b ON b.ddd = t.ddd AND b.numero = t.numero
