-- Aging band, phase and campaign band of every schema-A contract.
WITH c AS (SELECT id_contr, id_carteira, CAST(DATE '2024-06-28' - prim_venc_original AS INTEGER) AS d FROM contrato)
SELECT id_contr, id_carteira, d AS dias_atraso, CASE WHEN id_carteira = 110 AND d >= 61 THEN 'BK-3' WHEN d BETWEEN 7 AND 30 THEN 'BK-1' WHEN d BETWEEN 31 AND 60 THEN 'BK-2' WHEN d BETWEEN 61 AND 90 THEN 'BK-3' WHEN d BETWEEN 91 AND 120 THEN 'A2' WHEN d BETWEEN 121 AND 180 THEN 'A3' WHEN d BETWEEN 181 AND 360 THEN 'A4' WHEN d BETWEEN 361 AND 540 THEN 'A5' WHEN d BETWEEN 541 AND 720 THEN 'W1' WHEN d BETWEEN 721 AND 1080 THEN 'W2' WHEN d BETWEEN 1081 AND 1800 THEN 'W3' WHEN d BETWEEN 1801 AND 2190 THEN 'W4' WHEN d >= 2191 THEN 'W5' ELSE 'INDEFINIDO' END AS faixa,
       CASE WHEN d BETWEEN 91 AND 540 THEN 'ATIVO' WHEN d >= 541 THEN 'WO' ELSE 'INDEFINIDO' END AS fase,
       CASE WHEN id_carteira = 90 AND d BETWEEN 361 AND 720 THEN '1. 361 a 720 Dias'
            WHEN id_carteira = 90 AND d BETWEEN 721 AND 1000 THEN '2. 721 A 1000'
            WHEN id_carteira = 90 AND d >= 1800 THEN 'OVER 1800'
            WHEN id_carteira = 140 AND d BETWEEN 6 AND 30 THEN '1. 6 a 30 Dias'
            WHEN id_carteira = 140 AND d >= 31 THEN 'OVER 30' ELSE 'VERIFICAR' END AS campanha
FROM c
