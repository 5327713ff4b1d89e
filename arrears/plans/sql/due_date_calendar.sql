-- Weekday and week-of-month quarter of every schema-B agreement due date.
WITH d AS (SELECT cd_acordo, CAST(dt_vencimento AS DATE) AS v FROM cadacordo WHERE dt_vencimento IS NOT NULL)
SELECT cd_acordo, v AS vencimento, ['seg', 'ter', 'qua', 'qui', 'sex', 'sab', 'dom'][isodow(v)] AS dia_semana,
       CAST(least(floor((day(v) - 1) * 4 / day(last_day(v))) + 1, 4) AS INTEGER) AS semana_mes
FROM d
