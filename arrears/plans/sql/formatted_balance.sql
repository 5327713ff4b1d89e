-- Current balance as a decimal and as decimal-comma text.
WITH s AS (SELECT id_contr, TRY_CAST(TRY_CAST(replace(saldo_att, ',', '.') AS DECIMAL(38, 10)) AS DECIMAL(18, 2)) AS saldo FROM contrato)
SELECT id_contr, saldo, replace(CAST(saldo AS VARCHAR), '.', ',') AS saldo_texto FROM s
