-- Validity policies and line type of every schema-A phone.
SELECT id_tel, ddd || numero AS fone, CAST(strlen(ddd || numero) AS INTEGER) AS tamanho,
       strlen(numero) >= 8 AS min8, strlen(ddd || numero) >= 11 AS min11,
       CASE WHEN ddd || numero IS NULL THEN NULL
            ELSE strlen(ddd || numero) = 11 AND coalesce(TRY_CAST(left(numero, 1) AS INTEGER) BETWEEN 6 AND 9, false) END AS movel,
       CASE strlen(ddd || numero) WHEN 10 THEN 'FIXO' WHEN 11 THEN 'CELULAR' END AS tipo
FROM telefone
