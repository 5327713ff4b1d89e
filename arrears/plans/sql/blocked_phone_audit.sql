-- Numbers blocked from 2024-06-01 to the end of 2024-06-28, matched to every phone with that number and its owners' contracts.
SELECT b.cpf AS cpf_bloqueio, b.ddd, b.numero,
  CASE length(b.ddd || b.numero) WHEN 10 THEN 'FIXO' WHEN 11 THEN 'CELULAR' END AS tipo,
  b.observacao, b.inclusao, b.origem_cadastro, c.id_contr,
  CASE c.id_carteira WHEN 110 THEN 'AMIGAVEL' WHEN 111 THEN 'CONTENCIOSO' WHEN 113 THEN 'PJ AMIGAVEL'
    WHEN 114 THEN 'PJ CONTENCIOSO' WHEN 115 THEN 'ULTRA' END AS carteira
FROM telefone_bloqueado b
JOIN telefone t ON t.ddd = b.ddd AND t.numero = b.numero
JOIN contrato c ON NULLIF(regexp_replace(c.cpf, '[^0-9]', '', 'g'), '') = NULLIF(regexp_replace(t.cpf, '[^0-9]', '', 'g'), '')
WHERE b.inclusao BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-06-28 23:59:59'
  AND c.id_carteira IN (110, 111, 113, 114, 115)
