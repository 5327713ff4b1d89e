-- Messages sent 2024-05-30..2024-06-28 per lot and status, with cost and span.
SELECT m.id_lot, m.status_nome, l.nome AS campanha, l.business_nome, count(*) AS mensagens,
       CAST(l.preco * count(*) AS DECIMAL(38, 4)) AS custo_total, min(m.sent_date) AS primeiro_envio,
       max(m.last_date_status) AS ultimo_status
FROM mensagem m JOIN lote l ON l.id_lot = m.id_lot
WHERE CAST(m.sent_date AS DATE) BETWEEN DATE '2024-05-30' AND DATE '2024-06-28'
GROUP BY m.id_lot, m.status_nome, l.nome, l.business_nome, l.preco
