-- Contracts placed from 2024-01-01 to 2024-06-30, with their principal, per portfolio.
SELECT id_carteira, count(*) AS contratos, CAST(sum(principal) AS DECIMAL(28, 2)) AS principal
FROM contrato WHERE CAST(data_importacao AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY id_carteira
