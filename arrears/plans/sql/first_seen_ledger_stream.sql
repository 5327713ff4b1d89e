-- Ledger of contracts with a qualifying event: earliest event and load time per contract.
SELECT id_contr, min(data) AS primeiro_evento, min(dt_carga) AS primeira_carga
FROM historico WHERE classe IN (11, 18, 90, 484, 884, 958, 1238, 1880, 2149)
GROUP BY id_contr
