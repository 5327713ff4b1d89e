-- Each phone's last right-party contact merged with its events of classes 9, 11 and 18.
WITH e AS (
  SELECT id_tel, max(data) AS m FROM historico WHERE classe IN (9, 11, 18) AND id_tel IS NOT NULL GROUP BY id_tel
), r AS (
  SELECT t.id_tel, t.data_ult_cpc AS antes,
    CASE WHEN e.m IS NULL THEN t.data_ult_cpc WHEN t.data_ult_cpc IS NULL THEN e.m
         WHEN e.m > t.data_ult_cpc THEN e.m ELSE t.data_ult_cpc END AS depois
  FROM telefone t LEFT JOIN e ON e.id_tel = t.id_tel
)
SELECT id_tel, depois AS data_ult_cpc, depois IS DISTINCT FROM antes AS alterado FROM r
