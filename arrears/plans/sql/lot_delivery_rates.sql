-- Per lot: delivered, failed and pending messages, deliveries within one and two days, and the delivery rate.
WITH m AS (
  SELECT id_lot, upper(trim(status_nome)) AS s, epoch(last_date_status) - epoch(sent_date) AS lag FROM mensagem
), c AS (
  SELECT id_lot, count(*) AS mensagens,
    count(*) FILTER (WHERE s IN ('ENTREGUE', 'LIDA')) AS entregues,
    count(*) FILTER (WHERE s IN ('FALHA', 'EXPIRADA')) AS falhas,
    count(*) FILTER (WHERE s NOT IN ('ENTREGUE', 'LIDA', 'FALHA', 'EXPIRADA')) AS pendentes,
    count(*) FILTER (WHERE s = 'ENTREGUE' AND lag <= 86400) AS entregues_1d,
    count(*) FILTER (WHERE s = 'ENTREGUE' AND lag <= 172800) AS entregues_2d
  FROM m GROUP BY id_lot
)
SELECT c.id_lot, l.nome AS campanha, l.business_nome, l.step_nome, c.mensagens, c.entregues, c.falhas, c.pendentes,
  c.entregues_1d, c.entregues_2d,
  CAST((2 * c.entregues * 10000 + c.mensagens) // (2 * c.mensagens) AS DECIMAL(18, 0)) * CAST('0.0001' AS DECIMAL(5, 4)) AS taxa_entrega
FROM c LEFT JOIN lote l ON l.id_lot = c.id_lot
