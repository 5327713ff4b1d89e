-- Numbers reported wrong or unknown in the last three days.
SELECT DISTINCT t.ddd || t.numero AS telefone, 'A|V|Jun 28 2024 04:00AM|Jun 28 2024 11:59PM|' || CAST(t.ddd || t.numero AS VARCHAR) || '|ALL' AS linha
FROM historico h JOIN contrato c ON c.id_contr = h.id_contr JOIN telefone t ON t.id_tel = h.id_tel
WHERE CAST(h.data AS DATE) BETWEEN DATE '2024-06-26' AND DATE '2024-06-28' AND h.classe IN (251, 4179)
  AND c.id_carteira IN (110, 111, 113, 114, 115) AND c.status <> 8
  AND t.ddd IS NOT NULL AND t.numero IS NOT NULL
