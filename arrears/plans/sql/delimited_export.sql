-- Schema-A contracts as semicolon-delimited report lines.
SELECT id_contr, CASE WHEN regexp_matches(coalesce(CAST(id_contr AS VARCHAR), ''), '[;"' || chr(13) || chr(10) || ']') THEN '"' || replace(coalesce(CAST(id_contr AS VARCHAR), ''), '"', '""') || '"' ELSE coalesce(CAST(id_contr AS VARCHAR), '') END || ';' || CASE WHEN regexp_matches(coalesce(CAST(num_contrato AS VARCHAR), ''), '[;"' || chr(13) || chr(10) || ']') THEN '"' || replace(coalesce(CAST(num_contrato AS VARCHAR), ''), '"', '""') || '"' ELSE coalesce(CAST(num_contrato AS VARCHAR), '') END || ';' || CASE WHEN regexp_matches(coalesce(CAST(cpf AS VARCHAR), ''), '[;"' || chr(13) || chr(10) || ']') THEN '"' || replace(coalesce(CAST(cpf AS VARCHAR), ''), '"', '""') || '"' ELSE coalesce(CAST(cpf AS VARCHAR), '') END || ';' || CASE WHEN regexp_matches(coalesce(CAST(nome AS VARCHAR), ''), '[;"' || chr(13) || chr(10) || ']') THEN '"' || replace(coalesce(CAST(nome AS VARCHAR), ''), '"', '""') || '"' ELSE coalesce(CAST(nome AS VARCHAR), '') END || ';' || CASE WHEN regexp_matches(coalesce(CAST(email AS VARCHAR), ''), '[;"' || chr(13) || chr(10) || ']') THEN '"' || replace(coalesce(CAST(email AS VARCHAR), ''), '"', '""') || '"' ELSE coalesce(CAST(email AS VARCHAR), '') END || ';' || CASE WHEN regexp_matches(coalesce(CAST(fones_importacao AS VARCHAR), ''), '[;"' || chr(13) || chr(10) || ']') THEN '"' || replace(coalesce(CAST(fones_importacao AS VARCHAR), ''), '"', '""') || '"' ELSE coalesce(CAST(fones_importacao AS VARCHAR), '') END AS linha
FROM contrato
