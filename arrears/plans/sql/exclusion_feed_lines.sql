-- Exclusion lines of contracts flagged as blocked.
SELECT id_contr, 'A|A|Jun 28 2024 04:00AM|Jun 28 2024 11:59PM|' || CAST(id_contr AS VARCHAR) || '|ALL' AS linha FROM contrato WHERE bloqueio = 'S'
