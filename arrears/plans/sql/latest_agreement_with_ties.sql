-- Agreements at each contract's latest agreement time, ties kept.
WITH m AS (SELECT id_contr, max(dt_acordo) AS mx FROM acordo WHERE dt_acordo IS NOT NULL GROUP BY id_contr),
n AS (SELECT id_contr, dt_acordo, count(*) AS empatados FROM acordo WHERE dt_acordo IS NOT NULL GROUP BY id_contr, dt_acordo)
SELECT a.id_acordo, a.id_contr, a.dt_acordo, a.status, n.empatados
FROM acordo a JOIN m ON m.id_contr = a.id_contr AND m.mx = a.dt_acordo
JOIN n ON n.id_contr = a.id_contr AND n.dt_acordo = a.dt_acordo
