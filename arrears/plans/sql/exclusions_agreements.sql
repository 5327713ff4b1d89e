-- Account exclusion feed of fresh agreements and payment claims, both schemas.
WITH ph AS (SELECT DISTINCT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS k FROM telefone WHERE CAST(data_ult_cpc AS DATE) = DATE '2024-06-28'),
ev AS (SELECT DISTINCT id_contr FROM historico
       WHERE (CAST(data AS DATE) = DATE '2024-06-28' AND classe IN (11, 18, 90, 484, 884, 958, 1238, 1880, 2149))
          OR (CAST(data AS DATE) BETWEEN DATE '2024-06-26' AND DATE '2024-06-28' AND classe IN (11, 18, 484, 958, 1238))),
a AS (SELECT 'A' AS origem, c.id_contr AS id FROM contrato c
      WHERE c.id_carteira BETWEEN 110 AND 115 AND c.status <> 8
        AND c.id_contr IN (SELECT id_contr FROM ev) AND NULLIF(regexp_replace(c.cpf, '[^0-9]', '', 'g'), '') IN (SELECT k FROM ph)),
b AS (SELECT 'B' AS origem, cd_contrato AS id FROM cadcontrato
      WHERE cd_banco IN (73, 74, 75)
        AND (cd_contrato IN (SELECT cd_contrato FROM cadacionamento WHERE CAST(data_hora AS DATE) = DATE '2024-06-28' AND (strip_accents(upper(evento_nome)) LIKE '%ACORDO%' OR strip_accents(upper(evento_nome)) LIKE '%ALEGA PAGTO%'))
             OR cd_contrato IN (SELECT cd_contrato FROM cadacordo
                                WHERE CAST(dt_vencimento AS DATE) BETWEEN DATE '2024-06-26' AND DATE '2024-07-28' AND status <> 2)))
SELECT origem, id, 'A|A|Jun 28 2024 04:00AM|Jun 28 2024 11:59PM|' || CAST(id AS VARCHAR) || '|ALL' AS linha FROM (SELECT * FROM a UNION ALL SELECT * FROM b) u
