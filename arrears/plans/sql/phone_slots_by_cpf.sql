-- Each person's ten most recently reached distinct phones.
WITH v AS (
  SELECT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k, ddd || numero AS tel, max(data_ult_cpc) AS cpc FROM telefone
  WHERE NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') IS NOT NULL AND ddd IS NOT NULL AND numero IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY cpc DESC NULLS LAST, tel) AS rn FROM v)
SELECT k AS cpf, count(*) AS n_telefones, max(CASE WHEN rn = 1 THEN tel END) AS slot_01, max(CASE WHEN rn = 2 THEN tel END) AS slot_02, max(CASE WHEN rn = 3 THEN tel END) AS slot_03, max(CASE WHEN rn = 4 THEN tel END) AS slot_04, max(CASE WHEN rn = 5 THEN tel END) AS slot_05, max(CASE WHEN rn = 6 THEN tel END) AS slot_06, max(CASE WHEN rn = 7 THEN tel END) AS slot_07, max(CASE WHEN rn = 8 THEN tel END) AS slot_08, max(CASE WHEN rn = 9 THEN tel END) AS slot_09, max(CASE WHEN rn = 10 THEN tel END) AS slot_10 FROM r GROUP BY k
