-- Each contract's distinct phones as one list, latest contact first.
WITH v AS (
  SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, ddd || numero AS tel, max(data_ult_cpc) AS cpc FROM telefone
  WHERE NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') IS NOT NULL AND ddd IS NOT NULL AND numero IS NOT NULL GROUP BY 1, 2
), l AS (SELECT k, string_agg(tel, ',' ORDER BY cpc DESC NULLS LAST, tel) AS lista FROM v GROUP BY k)
SELECT c.id_contr, l.lista FROM contrato c JOIN l ON l.k = NULLIF(regexp_replace(c.cpf, '[^0-9]', '', 'g'), '')
