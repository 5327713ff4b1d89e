-- How schema-A agreements ended as of 2024-06-28, by portfolio and aging band when they were made.
WITH r AS (
  SELECT c.id_carteira, a.status, CAST(a.venc_parc_aberto AS DATE) + 12 < DATE '2024-06-28' AS atrasado,
         date_diff('day', prim_venc_original, CAST(dt_acordo AS DATE)) AS d
  FROM acordo a JOIN contrato c USING (id_contr) WHERE dt_acordo IS NULL OR CAST(dt_acordo AS DATE) <= DATE '2024-06-28'
), e AS (
  SELECT id_carteira, CASE WHEN id_carteira = 110 AND d >= 61 THEN 'BK-3' WHEN d BETWEEN 7 AND 30 THEN 'BK-1' WHEN d BETWEEN 31 AND 60 THEN 'BK-2'
      WHEN d BETWEEN 61 AND 90 THEN 'BK-3' WHEN d BETWEEN 91 AND 120 THEN 'A2' WHEN d BETWEEN 121 AND 180 THEN 'A3' WHEN d BETWEEN 181 AND 360 THEN 'A4'
      WHEN d BETWEEN 361 AND 540 THEN 'A5' WHEN d BETWEEN 541 AND 720 THEN 'W1' WHEN d BETWEEN 721 AND 1080 THEN 'W2' WHEN d BETWEEN 1081 AND 1800 THEN 'W3'
      WHEN d BETWEEN 1801 AND 2190 THEN 'W4' WHEN d >= 2191 THEN 'W5' ELSE 'INDEFINIDO' END AS faixa,
    CASE WHEN status IN (7, 8) THEN 'l' WHEN status = 4 OR (status = 0 AND atrasado) THEN 'q' WHEN status = 0 THEN 'e' ELSE 'o' END AS fim
  FROM r
)
SELECT id_carteira, faixa, count(*) AS acordos, count(*) FILTER (fim = 'l') AS liquidados, count(*) FILTER (fim = 'q') AS quebrados,
  count(*) FILTER (fim = 'e') AS em_andamento, count(*) FILTER (fim = 'o') AS outros
FROM e GROUP BY ALL
