-- Greatest e-mail per person across schema-A contracts.
SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS cpf, max(email) AS email, count(*) AS contratos FROM contrato
WHERE NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') IS NOT NULL GROUP BY 1 HAVING max(email) IS NOT NULL
