-- Clean ordered distinct phone list from each contract's raw text.
WITH t AS (
  SELECT id_contr, list_filter(list_transform(string_split(coalesce(fones_importacao, ''), ','),
                                              lambda x: regexp_replace(x, '[^0-9]', '', 'g')), lambda x: length(x) >= 11) AS l
  FROM contrato
), u AS (SELECT id_contr, list_slice(list_filter(l, lambda x, i: list_position(l, x) = i), 1, 10) AS telefones FROM t)
SELECT id_contr, telefones, CAST(len(telefones) AS INTEGER) AS quantidade FROM u
